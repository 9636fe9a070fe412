"""DataFrame-to-DataFrame operators over rules, calendars and change feeds."""
