"""Jobs that classify and parse rule text, one output row per schedule rule.

Each job reads only the columns it needs from ``schedule_rules`` (the scan's
ReadSchema shows the pruning) and is a single projection: no shuffle, so it
scales linearly with the rules table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recurio.functions import vocab
from recurio.operators import extract as ex
from recurio.plans.sqlparts import PARSED_RULES_CTE, case_position
from recurio.sources import tables


def _rules(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    return tables.schedule_rules(spark, data_dir).select(*cols)


def classify_by_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pattern type of each rule from its text alone, first match wins."""
    return ex.classify_by_text(_rules(spark, data_dir, "rule_id", "recurrence_text")).select(
        "rule_id", "pattern_type")


CLASSIFY_BY_TEXT_SQL = f"WITH {PARSED_RULES_CTE} SELECT rule_id, pattern_type FROM parsed"


def extract_day_of_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """N of 'day N of every' in each rule's text."""
    return ex.extract_day_of_month(_rules(spark, data_dir, "rule_id", "recurrence_text")).select(
        "rule_id", "day_num")


EXTRACT_DAY_OF_MONTH_SQL = f"WITH {PARSED_RULES_CTE} SELECT rule_id, day_num FROM parsed"


def extract_effective_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """The short-form effective date of each rule."""
    return ex.extract_effective_date(_rules(spark, data_dir, "rule_id", "recurrence_text")).select(
        "rule_id", "effective_date")


EXTRACT_EFFECTIVE_DATE_SQL = f"WITH {PARSED_RULES_CTE} SELECT rule_id, effective_date FROM parsed"


def extract_effective_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Effective day, month number and year of each rule, unchecked as a date."""
    return ex.extract_effective_parts(_rules(spark, data_dir, "rule_id", "recurrence_text")).select(
        "rule_id", "eff_day", "eff_month_num", "eff_year")


EXTRACT_EFFECTIVE_PARTS_SQL = (f"WITH {PARSED_RULES_CTE} "
                               "SELECT rule_id, eff_day, eff_month_num, eff_year FROM parsed")


def extract_end_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 'until' date text, else the occurrence count, of each rule."""
    return ex.extract_end_condition(_rules(spark, data_dir, "rule_id", "recurrence_text")).select(
        "rule_id", "end_condition")


EXTRACT_END_CONDITION_SQL = """
SELECT rule_id,
  coalesce(nullif(regexp_extract(lower(recurrence_text), 'until (\\d{2}-[a-z]{3}-\\d{2})', 1), ''),
           nullif(regexp_extract(lower(recurrence_text), 'for (\\d+) occurrences', 1), '')) AS end_condition
FROM schedule_rules"""


def extract_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weekday word after 'on ' and its ISO number."""
    return ex.extract_weekday(_rules(spark, data_dir, "rule_id", "recurrence_text")).select(
        "rule_id", "weekday_text", "target_dow")


EXTRACT_WEEKDAY_SQL = f"WITH {PARSED_RULES_CTE} SELECT rule_id, weekday_text, target_dow FROM parsed"


def extract_week_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """The week interval of weekly-style rules."""
    return ex.extract_week_interval(_rules(spark, data_dir, "rule_id", "recurrence_text")).select(
        "rule_id", "week_interval")


EXTRACT_WEEK_INTERVAL_SQL = """
SELECT rule_id,
  CASE WHEN regexp_extract(lower(recurrence_text), 'every (\\d+) weeks', 1) <> ''
       THEN try_cast(regexp_extract(lower(recurrence_text), 'every (\\d+) weeks', 1) AS INTEGER)
       WHEN contains(lower(recurrence_text), 'every two weeks')
         OR contains(lower(recurrence_text), 'every other week') THEN 2 END AS week_interval
FROM schedule_rules"""


def extract_long_effective_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long-form effective dates ('effective 5 June 2025')."""
    return ex.extract_long_effective_date(_rules(spark, data_dir, "rule_id", "recurrence_text")).select(
        "rule_id", "long_effective_date")


_LONG_MONTH = case_position(
    "regexp_extract(lower(recurrence_text), 'effective (\\d{1,2}) ([a-z]+) (\\d{4})', 2)",
    vocab.MONTH_NAMES)
EXTRACT_LONG_EFFECTIVE_DATE_SQL = f"""
SELECT rule_id,
  CASE WHEN {_LONG_MONTH} IS NOT NULL THEN try_cast(printf('%04d-%02d-%02d',
       try_cast(regexp_extract(lower(recurrence_text), 'effective (\\d{{1,2}}) ([a-z]+) (\\d{{4}})', 3) AS INTEGER),
       {_LONG_MONTH},
       try_cast(regexp_extract(lower(recurrence_text), 'effective (\\d{{1,2}}) ([a-z]+) (\\d{{4}})', 1) AS INTEGER))
       AS DATE) END AS long_effective_date
FROM schedule_rules"""


def flag_invalid_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rules whose day number or an effective-date part is missing."""
    return ex.flag_invalid_monthly(_rules(spark, data_dir, "rule_id", "recurrence_text")).select(
        "rule_id", "is_invalid")


FLAG_INVALID_MONTHLY_SQL = f"""WITH {PARSED_RULES_CTE}
SELECT rule_id, (day_num IS NULL OR eff_day IS NULL OR eff_month_num IS NULL OR eff_year IS NULL)
  AS is_invalid FROM parsed"""


def label_frequency_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pattern type and parameter of each rule from its upstream frequency label and text."""
    rules = _rules(spark, data_dir, "rule_id", "frequency", "recurrence_text")
    return ex.extract_pattern_value(rules).select(
        "rule_id", "frequency", "recurrence_text", "pattern_type", "pattern_value")


_LT = "lower(recurrence_text)"
LABEL_FREQUENCY_PATTERNS_CORE_SQL = f"""
labelled_type AS (
  SELECT rule_id, frequency, recurrence_text, {_LT} AS lt,
    CASE
      WHEN frequency = 'Daily' THEN CASE
        WHEN contains({_LT}, 'every business day') OR contains({_LT}, 'first business day')
          OR contains({_LT}, 'last business day') THEN 'business_day'
        WHEN contains({_LT}, 'every day') THEN 'daily' END
      WHEN frequency = 'Annually' THEN 'annual'
      WHEN frequency = 'Every 6 Months' THEN 'half_yearly'
      WHEN frequency = 'Every other Week' THEN 'bi_weekly'
      WHEN frequency = 'Monthly' THEN CASE
        WHEN contains({_LT}, 'first business day') OR contains({_LT}, 'last business day')
          THEN 'business_day' ELSE 'monthly' END
      WHEN frequency = 'Quarterly' THEN 'quarterly'
      WHEN frequency = 'One-Time' THEN 'one_time'
    END AS pattern_type
  FROM schedule_rules
), labelled AS (
  SELECT rule_id, frequency, recurrence_text, pattern_type,
    CASE
      WHEN pattern_type = 'business_day' THEN CASE
        WHEN contains(lt, 'every business day') THEN 'every'
        WHEN contains(lt, 'first business day') THEN 'first'
        WHEN contains(lt, 'last business day') THEN 'last' END
      WHEN pattern_type = 'daily' THEN 'every'
      WHEN pattern_type IN ('annual', 'half_yearly', 'quarterly') THEN regexp_extract(lt, 'day (\\d+)', 1)
      WHEN pattern_type = 'monthly' THEN CASE
        WHEN regexp_extract(lt, 'day (\\d+)', 1) = '' AND contains(lt, 'first of') THEN '1'
        ELSE regexp_extract(lt, 'day (\\d+)', 1) END
      WHEN pattern_type = 'bi_weekly' THEN regexp_extract(lt, 'on (\\w+)', 1)
    END AS pattern_value
  FROM labelled_type
)"""
LABEL_FREQUENCY_PATTERNS_SQL = f"WITH {LABEL_FREQUENCY_PATTERNS_CORE_SQL} SELECT * FROM labelled"


# Label-based (type, value) and text-based types that describe the same rule.
AGREEING_PAIRS = (
    ("business_day", "every", "daily_business"),
    ("business_day", "first", "first_business"),
    ("business_day", "last", "last_business"),
    ("daily", None, "daily"),
    ("bi_weekly", None, "biweekly"),
    ("monthly", None, "monthly_fixed"),
    ("monthly", None, "monthly_first"),
    ("quarterly", None, "monthly_fixed"),
    ("half_yearly", None, "monthly_fixed"),
    ("annual", None, "monthly_fixed"),
    ("one_time", None, "unknown"),
)


def classifier_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rules whose frequency label and text classify differently (a NULL label type included).

    The agreeing pairs form an eleven-row table; each rule's (label type,
    value, text type) is anti-joined against it (broadcast: its size is
    fixed), so only disagreeing rules remain.  The value takes part only for
    business-day labels.
    """
    rules = _rules(spark, data_dir, "rule_id", "frequency", "recurrence_text")
    labelled = ex.extract_pattern_value(rules).withColumnRenamed("pattern_type", "frequency_type")
    both = ex.classify_by_text(labelled).withColumnRenamed("pattern_type", "text_type")
    pairs = spark.createDataFrame([(f, v or "", t) for f, v, t in AGREEING_PAIRS],
                                  "frequency_type string, _value string, text_type string")
    value = F.when(F.col("frequency_type") == "business_day", F.col("pattern_value")).otherwise(F.lit(""))
    return (both.withColumn("_value", value)
            .join(F.broadcast(pairs), ["frequency_type", "_value", "text_type"], "left_anti")
            .select("rule_id", "frequency", "frequency_type", "text_type"))


_PAIRS_SQL = " OR ".join(
    f"(l.pattern_type = '{f}' AND t.pattern_type = '{tt}'"
    + (f" AND l.pattern_value = '{v}')" if v else ")")
    for f, v, tt in AGREEING_PAIRS)
CLASSIFIER_DISAGREEMENT_SQL = f"""WITH {PARSED_RULES_CTE}, {LABEL_FREQUENCY_PATTERNS_CORE_SQL}
SELECT l.rule_id, l.frequency, l.pattern_type AS frequency_type, t.pattern_type AS text_type
FROM labelled l JOIN parsed t USING (rule_id)
WHERE NOT coalesce({_PAIRS_SQL}, false)"""


def pattern_type_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule counts per stored frequency label and text pattern type."""
    rules = ex.classify_by_text(_rules(spark, data_dir, "frequency", "recurrence_text"))
    return rules.groupBy("frequency", "pattern_type").agg(F.count(F.lit(1)).alias("rules"))


PATTERN_TYPE_PROFILE_SQL = f"""WITH {PARSED_RULES_CTE}
SELECT frequency, pattern_type, count(*) AS rules FROM parsed GROUP BY ALL"""


def start_effective_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rules whose start date differs from the effective date in their text, with the gap in days."""
    rules = ex.extract_effective_date(_rules(spark, data_dir, "rule_id", "start_date", "recurrence_text"))
    return (rules.where(F.col("start_date").isNotNull() & F.col("effective_date").isNotNull()
                        & (F.col("start_date") != F.col("effective_date")))
            .select("rule_id", "start_date", "effective_date",
                    F.datediff("effective_date", "start_date").alias("days_apart")))


START_EFFECTIVE_MISMATCH_SQL = f"""WITH {PARSED_RULES_CTE}
SELECT rule_id, start_date, effective_date, CAST(effective_date - start_date AS INTEGER) AS days_apart
FROM parsed WHERE start_date IS NOT NULL AND effective_date IS NOT NULL AND start_date <> effective_date"""


def duplicate_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rules registered more than once: same account, label, text and start date (NULL equals NULL).

    Texts are compared by their SHA-256 digests, so no text is ever shuffled.  Group sizes
    come from an aggregate (combined map-side, so a huge group of copies costs one row per
    task), then each rule meets its group's row in a join on the four columns.  The grouped
    side has one row per group, so a hot group is one row that AQE's skew handling
    replicates to the split tasks of the big side.
    """
    keys = ["account_code", "frequency", "digest", "start_date"]
    rules = _rules(spark, data_dir, "rule_id", "account_code", "frequency", "recurrence_text", "start_date").select(
        "rule_id", "account_code", "frequency", F.unhex(F.sha2("recurrence_text", 256)).alias("digest"), "start_date")
    groups = (rules.groupBy(*keys)
              .agg(F.count(F.lit(1)).alias("group_size"), F.min("rule_id").alias("first_rule_id"))
              .where(F.col("group_size") >= 2))
    g = groups.alias("g")
    r = rules.alias("r")
    cond = None
    for k in keys:
        c = F.col(f"r.{k}").eqNullSafe(F.col(f"g.{k}"))
        cond = c if cond is None else cond & c
    return r.join(g, cond, "inner").select("r.rule_id", "g.first_rule_id", "g.group_size")


DUPLICATE_RULES_SQL = """
SELECT rule_id,
       min(rule_id) OVER (PARTITION BY account_code, frequency, recurrence_text, start_date) AS first_rule_id,
       count(*) OVER (PARTITION BY account_code, frequency, recurrence_text, start_date) AS group_size
FROM schedule_rules
QUALIFY count(*) OVER (PARTITION BY account_code, frequency, recurrence_text, start_date) >= 2"""


def approx_distinct_texts_per_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account, the number of distinct rule texts, told apart by 64-bit hashes (NULL ignored).

    The first aggregation removes repeats within each task and spreads the hot
    account over the cluster by hash; only numbers are shuffled, never texts.
    """
    hashes = _rules(spark, data_dir, "account_code", "recurrence_text").select(
        "account_code", F.when(F.col("recurrence_text").isNotNull(), F.xxhash64("recurrence_text")).alias("text_hash"))
    return hashes.distinct().groupBy("account_code").agg(
        F.count("text_hash").cast("double").alias("approx_distinct_texts"))


def classify_by_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pattern type of each rule from its upstream frequency label (exact) and its text."""
    rules = _rules(spark, data_dir, "rule_id", "frequency", "recurrence_text")
    return ex.classify_by_frequency(rules).select("rule_id", "frequency", "pattern_type")


CLASSIFY_BY_FREQUENCY_SQL = (f"WITH {LABEL_FREQUENCY_PATTERNS_CORE_SQL} "
                             "SELECT rule_id, frequency, pattern_type FROM labelled")


def unrecognized_rule_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wordings of rules that the text classifier does not know, the most frequent first.

    A wording is the lower-cased text before its effective date or end, with numbers
    replaced by ``#``; white space stays, since it may be why a text is not recognised.
    """
    rules = ex.classify_by_text(_rules(spark, data_dir, "rule_id", "recurrence_text"))
    phrase = F.regexp_replace(F.lower("recurrence_text"), r"(?s)(effective |until |for [0-9]+ occurrences).*", "")
    phrase = F.regexp_replace(phrase, "[0-9]{2}-[a-z]{3}-[0-9]{2}", "<date>")
    return (rules.where((F.col("pattern_type") == "unknown") & F.col("recurrence_text").isNotNull())
            .groupBy(F.regexp_replace(phrase, "[0-9]+", "#").alias("phrase"))
            .agg(F.count(F.lit(1)).alias("rules"), F.min("rule_id").alias("example_rule_id"))
            .orderBy(F.desc("rules"), "phrase"))


UNRECOGNIZED_RULE_PHRASES_SQL = f"""WITH {PARSED_RULES_CTE}
SELECT regexp_replace(regexp_replace(regexp_replace(
         lt, '(effective |until |for [0-9]+ occurrences).*', '', 's'),
         '[0-9]{{2}}-[a-z]{{3}}-[0-9]{{2}}', '<date>', 'g'), '[0-9]+', '#', 'g') AS phrase,
       count(*) AS rules, min(rule_id) AS example_rule_id
FROM parsed WHERE pattern_type = 'unknown' AND recurrence_text IS NOT NULL GROUP BY 1"""
