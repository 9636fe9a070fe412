"""recurio: recurring schedules and business calendars on Spark.

Turns tables of free-text recurrence rules ("Occurs day 31 of every month
effective 10-Feb-25") into typed columns and due dates against a
business-day calendar, and keeps those due dates current as rules change.
"""

__version__ = "0.2.0"
