"""Reports over the campaign table: curation, projections, splits, rates and encodings.

Each function takes a Spark session and the directory holding the input
tables (``campaign_customers.parquet`` and friends) and returns a DataFrame.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sendwise.functions.stats import erfc, erfc_sql, yates_chi2
from sendwise.operators import metrics, preprocess, splits
from sendwise.plans import tables
from sendwise.session import dataset_work_dir, table_path
from sendwise.sources import campaign as cs


def campaign_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate and curate the raw campaign table, writing the curated copy."""
    target = f"{dataset_work_dir(spark, tables_dir)}/curated/campaign_customers"
    return cs.ingest_campaign(spark, table_path(tables_dir, "campaign_customers"), target)


def feature_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key, numeric features, normalised categories and label of every customer."""
    return cs.feature_projection(tables.campaign(spark, tables_dir))


def sent_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contacted customers only, all ten columns as stored."""
    return cs.sent_only(tables.campaign(spark, tables_dir)).select(*cs.CAMPAIGN_COLUMNS)


def open_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers, labelled customers, opens and open rate, overall and for sent = 1."""
    return metrics.open_rate(tables.campaign(spark, tables_dir, ("customer_id", "sent", "opened")))


def rule_label(spark: SparkSession, tables_dir: str, preset: str = "main") -> DataFrame:
    """Rule-based open points and probability of every customer."""
    return preprocess.rule_points(tables.campaign(spark, tables_dir, ("customer_id", *cs.FEATURES)), preset).select(
        "customer_id", "open_points", "open_prob"
    )


def class_box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact box-plot statistics of recency and income by open label."""
    cols = ("customer_id", "opened", "last_purchase_days", "income")
    return metrics.class_box_stats(tables.campaign(spark, tables_dir, cols))


def class_box_stats_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quartiles of recency and income by open label."""
    cols = ("customer_id", "opened", "last_purchase_days", "income")
    return metrics.class_box_stats_approx(tables.campaign(spark, tables_dir, cols))


def standard_scale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric features standardised with statistics of contacted customers."""
    cust = tables.campaign(spark, tables_dir, ("customer_id", cs.SENT, *cs.NUMERIC_FEATURES))
    state = preprocess.fit_preprocessor(cs.sent_only(cust), categorical=())
    return state.apply(cust.select("customer_id", *cs.NUMERIC_FEATURES)).select("customer_id", *cs.NUMERIC_FEATURES)


def one_hot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Channel and type indicators, first category dropped, unknown values all zero."""
    return preprocess.one_hot(tables.campaign(spark, tables_dir, ("customer_id", *cs.CATEGORICAL_FEATURES)))


def class_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Balanced class weights n / (2 n_c) over contacted, labelled customers."""
    rows = contacted_labelled(spark, tables_dir)
    counts = rows.groupBy("opened").agg(F.count(F.lit(1)).alias("rows"))
    n = counts.agg(F.sum("rows").alias("n")).collect()[0]["n"] or 0
    return counts.select(
        F.col("opened").cast("int"), F.col("rows").cast("bigint"), (F.lit(float(n)) / (2.0 * F.col("rows"))).alias("weight")
    )


def holdout_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact seeded 20% holdout of all customers."""
    return splits.holdout_split(tables.campaign(spark, tables_dir, ("customer_id",))).select("customer_id", "side")


def contacted_labelled(spark: SparkSession, tables_dir: str) -> DataFrame:
    cust = tables.campaign(spark, tables_dir, ("customer_id", "sent", "opened"))
    return cust.filter((F.col("sent") == 1) & F.col("opened").isNotNull())


def stratified_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact stratified 80/20 split of contacted, labelled customers."""
    rows = contacted_labelled(spark, tables_dir).select("customer_id", "opened")
    return splits.stratified_split(rows).select("customer_id", "opened", "side")


def exact_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seeded sample of exactly round-half-even(0.3 n) customers."""
    return splits.exact_sample(tables.campaign(spark, tables_dir, ("customer_id",))).select("customer_id")


def shuffle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seeded random permutation of all customers."""
    return splits.shuffle_positions(tables.campaign(spark, tables_dir, ("customer_id",))).select(
        "customer_id", "position"
    )


def stratified_folds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five class-balanced folds of contacted, labelled customers."""
    rows = contacted_labelled(spark, tables_dir).select("customer_id", "opened")
    return splits.stratified_folds(rows).select("customer_id", "opened", "fold")



def segment_open_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contacts, labelled contacts, opens and open rate per channel and campaign type.

    Categories are normalised first, so case and spacing variants fall in one
    segment; unknown values keep their own segment and null is a segment too.
    """
    cust = cs.normalise_categories(cs.sent_only(tables.campaign(spark, tables_dir, ("customer_id", *cs.CATEGORICAL_FEATURES, cs.SENT, cs.LABEL))))
    return cust.groupBy("campaign_channel", "campaign_type").agg(
        F.count(F.lit(1)).alias("contacts"),
        F.count("opened").alias("labelled"),
        F.coalesce(F.sum("opened"), F.lit(0)).cast("bigint").alias("opens"),
    ).withColumn("open_rate", F.try_divide(F.col("opens").cast("double"), F.col("labelled").cast("double")))



def uplift_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where sending adds most: open rates of contacted and other customers per channel and type, tested for equality."""
    cols = ("customer_id", *cs.CATEGORICAL_FEATURES, "sent", "opened")
    cust = cs.normalise_categories(tables.campaign(spark, tables_dir, cols)).where("sent is not null and opened is not null")
    cust = cust.fillna("unknown", list(cs.CATEGORICAL_FEATURES))
    sums = cust.groupBy(*cs.CATEGORICAL_FEATURES).agg(
        F.count_if(F.col("sent") == 1).alias("contacted"),
        F.count_if((F.col("sent") == 1) & (F.col("opened") == 1)).alias("contacted_opens"),
        F.count_if(F.col("sent") == 0).alias("not_contacted"),
        F.count_if((F.col("sent") == 0) & (F.col("opened") == 1)).alias("not_contacted_opens"),
    )
    a, c = F.col("contacted_opens"), F.col("not_contacted_opens")
    return (
        sums.withColumn("uplift", F.try_divide(a, "contacted") - F.try_divide(c, "not_contacted"))
        .withColumn("chi2", yates_chi2(a, F.col("contacted") - a, c, F.col("not_contacted") - c))
        .withColumn("p_value", F.when(F.col("chi2").isNotNull(), erfc(F.sqrt(F.col("chi2") / 2))))
        .withColumn("significant", F.col("p_value") < 0.05)
    )


def campaign_validation(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every missing or impossible value of the campaign table, one row per customer and column.

    Writes three tables below ``out_dir`` (by default a new folder): ``clean``
    customers, ``quarantined`` ones with their problems, and ``problem_counts``.
    """
    path = table_path(tables_dir, "campaign_customers")
    cs.require_schema(spark.read.parquet(path).schema)
    out = out_dir or f"{dataset_work_dir(spark, tables_dir)}/validation/{uuid.uuid4().hex}"
    checked = cs.with_problems(tables.campaign(spark, tables_dir))
    checked.where(F.size("problems") == 0).drop("problems").write.parquet(f"{out}/clean")
    checked.where(F.size("problems") > 0).write.parquet(f"{out}/quarantined")
    problems = spark.read.parquet(f"{out}/quarantined").select("customer_id", F.inline("problems"))
    problems.groupBy("column_name", "problem").count().write.parquet(f"{out}/problem_counts")
    return problems


def channel_uplift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open rate of contacted against not-contacted customers per channel, and the difference.

    Every customer carries a label whether or not the campaign was sent, so
    the gap between the two groups' open rates is a first estimate of what
    sending adds in each channel (channels normalised; null is a channel too).
    """
    cols = ("customer_id", "campaign_channel", "sent", "opened")
    cust = cs.normalise_categories(tables.campaign(spark, tables_dir, cols)).filter(
        F.col("sent").isNotNull() & F.col("opened").isNotNull()
    )
    sent = F.col("sent") == 1
    agg = cust.groupBy("campaign_channel").agg(
        F.sum(F.when(sent, 1).otherwise(0)).cast("bigint").alias("contacted"),
        F.sum(F.when(~sent, 1).otherwise(0)).cast("bigint").alias("not_contacted"),
        F.sum(F.when(sent, F.col("opened")).otherwise(0)).alias("_os"),
        F.sum(F.when(~sent, F.col("opened")).otherwise(0)).alias("_on"),
    )
    rate_s = F.try_divide(F.col("_os").cast("double"), F.col("contacted").cast("double"))
    rate_n = F.try_divide(F.col("_on").cast("double"), F.col("not_contacted").cast("double"))
    return agg.select(
        "campaign_channel", "contacted", "not_contacted",
        rate_s.alias("contacted_open_rate"), rate_n.alias("not_contacted_open_rate"),
        (rate_s - rate_n).alias("uplift"),
    )


# Reference SQL (DuckDB dialect) over the input tables registered as views under
# their own names.  Each states what the query of the same name returns; the
# tests compare the Spark results with them.

_CUSTOMERS = "WITH c AS (SELECT DISTINCT * FROM campaign_customers)"
_NORM = "NULLIF(lower(regexp_replace({c}, '^\\s+|\\s+$', '', 'g')), '')"


def _u(salt: str) -> str:
    return (
        f"(('0x' || substr(md5('42:{salt}:' || CAST(customer_id AS VARCHAR)), 1, 13))::BIGINT"
        " / 4503599627370496::DOUBLE)"
    )


CAMPAIGN_INGEST_SQL = f"""{_CUSTOMERS}
SELECT customer_id, age, income, tenure, last_purchase_days, avg_order_value,
       {_NORM.format(c='campaign_channel')} AS campaign_channel,
       {_NORM.format(c='campaign_type')} AS campaign_type, sent, opened
FROM c"""

FEATURE_PROJECTION_SQL = f"""{_CUSTOMERS}
SELECT customer_id, age, income, tenure, last_purchase_days, avg_order_value,
       {_NORM.format(c='campaign_channel')} AS campaign_channel,
       {_NORM.format(c='campaign_type')} AS campaign_type, opened
FROM c"""

SENT_FILTER_SQL = f"""{_CUSTOMERS}
SELECT * FROM c WHERE sent = 1"""

OPEN_RATE_SQL = f"""{_CUSTOMERS}
SELECT 'all' AS population, count(*) AS customers, count(opened) AS labelled,
       CAST(coalesce(sum(opened), 0) AS BIGINT) AS opens,
       sum(opened)::DOUBLE / nullif(count(opened), 0) AS open_rate
FROM c
UNION ALL
SELECT 'sent', count(*), count(opened), CAST(coalesce(sum(opened), 0) AS BIGINT),
       sum(opened)::DOUBLE / nullif(count(opened), 0)
FROM c WHERE sent = 1"""

RULE_LABEL_SQL = f"""{_CUSTOMERS}
SELECT customer_id,
       CAST(least(95, 5
         + CASE WHEN last_purchase_days < 60 THEN 40 ELSE 0 END
         + CASE WHEN income > 60000 THEN 20 ELSE 0 END
         + CASE WHEN {_NORM.format(c='campaign_channel')} = 'email' THEN 25 ELSE 0 END
         + CASE WHEN {_NORM.format(c='campaign_type')} = 'promotional' THEN 15 ELSE 0 END) AS INTEGER) AS open_points,
       least(95, 5
         + CASE WHEN last_purchase_days < 60 THEN 40 ELSE 0 END
         + CASE WHEN income > 60000 THEN 20 ELSE 0 END
         + CASE WHEN {_NORM.format(c='campaign_channel')} = 'email' THEN 25 ELSE 0 END
         + CASE WHEN {_NORM.format(c='campaign_type')} = 'promotional' THEN 15 ELSE 0 END) / 100.0 AS open_prob
FROM c"""

CLASS_BOX_STATS_SQL = f"""{_CUSTOMERS},
long AS (
  SELECT 'last_purchase_days' AS feature, opened, CAST(last_purchase_days AS DOUBLE) AS value FROM c
  UNION ALL SELECT 'income', opened, CAST(income AS DOUBLE) FROM c),
v AS (SELECT * FROM long WHERE opened IS NOT NULL AND value IS NOT NULL),
q AS (
  SELECT feature, opened, count(*) AS rows,
         quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3
  FROM v GROUP BY feature, opened)
SELECT q.feature, q.opened, q.rows, q.q1, q.median, q.q3,
       min(v.value) FILTER (WHERE v.value >= q.q1 - 1.5 * (q.q3 - q.q1) AND v.value <= q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_low,
       max(v.value) FILTER (WHERE v.value >= q.q1 - 1.5 * (q.q3 - q.q1) AND v.value <= q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_high,
       count(*) FILTER (WHERE v.value < q.q1 - 1.5 * (q.q3 - q.q1) OR v.value > q.q3 + 1.5 * (q.q3 - q.q1)) AS outliers
FROM q JOIN v USING (feature, opened)
GROUP BY q.feature, q.opened, q.rows, q.q1, q.median, q.q3"""

STANDARD_SCALE_SQL = f"""{_CUSTOMERS},
s AS (
  SELECT avg(age) ma, stddev_pop(age) sa, avg(income) mi, stddev_pop(income) si,
         avg(tenure) mt, stddev_pop(tenure) st, avg(last_purchase_days) ml, stddev_pop(last_purchase_days) sl,
         avg(avg_order_value) mv, stddev_pop(avg_order_value) sv
  FROM c WHERE sent = 1)
SELECT customer_id,
       (age - ma) / CASE WHEN sa = 0 THEN 1 ELSE sa END AS age,
       (income - mi) / CASE WHEN si = 0 THEN 1 ELSE si END AS income,
       (tenure - mt) / CASE WHEN st = 0 THEN 1 ELSE st END AS tenure,
       (last_purchase_days - ml) / CASE WHEN sl = 0 THEN 1 ELSE sl END AS last_purchase_days,
       (avg_order_value - mv) / CASE WHEN sv = 0 THEN 1 ELSE sv END AS avg_order_value
FROM c, s"""

ONE_HOT_SQL = f"""{_CUSTOMERS}
SELECT customer_id,
       CASE WHEN {_NORM.format(c='campaign_channel')} = 'push' THEN 1 ELSE 0 END AS campaign_channel_push,
       CASE WHEN {_NORM.format(c='campaign_channel')} = 'social' THEN 1 ELSE 0 END AS campaign_channel_social,
       CASE WHEN {_NORM.format(c='campaign_type')} = 'loyalty' THEN 1 ELSE 0 END AS campaign_type_loyalty,
       CASE WHEN {_NORM.format(c='campaign_type')} = 'promotional' THEN 1 ELSE 0 END AS campaign_type_promotional
FROM c"""

CLASS_WEIGHTS_SQL = f"""{_CUSTOMERS},
r AS (SELECT opened FROM c WHERE sent = 1 AND opened IS NOT NULL)
SELECT opened, count(*) AS rows, (SELECT count(*) FROM r)::DOUBLE / (2.0 * count(*)) AS weight
FROM r GROUP BY opened"""

HOLDOUT_SPLIT_SQL = f"""{_CUSTOMERS},
r AS (SELECT customer_id, row_number() OVER (ORDER BY {_u('holdout')}, customer_id) AS rn FROM c)
SELECT customer_id,
       CASE WHEN rn <= ceil(0.2::DOUBLE * (SELECT count(*) FROM c)) THEN 'holdout' ELSE 'train' END AS side
FROM r"""

STRATIFIED_SPLIT_SQL = f"""{_CUSTOMERS},
r AS (SELECT customer_id, opened FROM c WHERE sent = 1 AND opened IS NOT NULL),
m AS (SELECT count(*) AS m, CAST(ceil(0.2::DOUBLE * count(*)) AS BIGINT) AS t FROM r),
k AS (
  SELECT opened, count(*) AS mc, (m.t * count(*)) // m.m AS base, m.t * count(*) - ((m.t * count(*)) // m.m) * m.m AS rem
  FROM r, m GROUP BY opened, m.t, m.m),
q AS (
  SELECT opened, base + CASE WHEN row_number() OVER (ORDER BY rem DESC, opened)
                                  <= (SELECT t FROM m) - (SELECT sum(base) FROM k) THEN 1 ELSE 0 END AS quota
  FROM k),
ranked AS (
  SELECT customer_id, opened, row_number() OVER (PARTITION BY opened ORDER BY {_u('stratified')}, customer_id) AS rn FROM r)
SELECT customer_id, ranked.opened, CASE WHEN rn <= quota THEN 'test' ELSE 'train' END AS side
FROM ranked JOIN q USING (opened)"""

EXACT_SAMPLE_SQL = f"""{_CUSTOMERS},
r AS (SELECT customer_id, row_number() OVER (ORDER BY {_u('sample')}, customer_id) AS rn FROM c)
SELECT customer_id FROM r WHERE rn <= round_even(0.3::DOUBLE * (SELECT count(*) FROM c), 0)"""

SHUFFLE_SQL = f"""{_CUSTOMERS}
SELECT customer_id, row_number() OVER (ORDER BY {_u('shuffle')}, customer_id) - 1 AS position FROM c"""

STRATIFIED_FOLDS_SQL = f"""{_CUSTOMERS}
SELECT customer_id, opened,
       CAST((row_number() OVER (PARTITION BY opened ORDER BY {_u('folds')}, customer_id) - 1) % 5 AS INTEGER) AS fold
FROM c WHERE sent = 1 AND opened IS NOT NULL"""

SEGMENT_OPEN_RATES_SQL = f"""{_CUSTOMERS},
s AS (SELECT {_NORM.format(c='campaign_channel')} AS campaign_channel, {_NORM.format(c='campaign_type')} AS campaign_type,
             opened FROM c WHERE sent = 1)
SELECT campaign_channel, campaign_type, count(*) AS contacts, count(opened) AS labelled,
       CAST(coalesce(sum(opened), 0) AS BIGINT) AS opens, sum(opened)::DOUBLE / nullif(count(opened), 0) AS open_rate
FROM s GROUP BY campaign_channel, campaign_type"""

CHANNEL_UPLIFT_SQL = f"""{_CUSTOMERS},
s AS (SELECT {_NORM.format(c='campaign_channel')} AS campaign_channel, sent, opened FROM c
      WHERE sent IS NOT NULL AND opened IS NOT NULL),
a AS (SELECT campaign_channel, CAST(count(*) FILTER (WHERE sent = 1) AS BIGINT) AS contacted,
             CAST(count(*) FILTER (WHERE sent <> 1) AS BIGINT) AS not_contacted,
             sum(opened) FILTER (WHERE sent = 1) AS os, sum(opened) FILTER (WHERE sent <> 1) AS onn
      FROM s GROUP BY campaign_channel)
SELECT campaign_channel, contacted, not_contacted, coalesce(os, 0)::DOUBLE / nullif(contacted, 0) AS contacted_open_rate,
       coalesce(onn, 0)::DOUBLE / nullif(not_contacted, 0) AS not_contacted_open_rate,
       coalesce(os, 0)::DOUBLE / nullif(contacted, 0) - coalesce(onn, 0)::DOUBLE / nullif(not_contacted, 0) AS uplift
FROM a"""

_SEGMENT_CHI2 = """CASE WHEN n1 > 0 AND n0 > 0 AND o1 + o0 > 0 AND n1 + n0 > o1 + o0 THEN
  (n1 + n0) * greatest(abs(o1 * (n0 - o0) - (n1 - o1) * o0) - (n1 + n0) / 2, 0) ** 2
  / (n1 * n0 * (o1 + o0) * (n1 + n0 - o1 - o0)) END"""

UPLIFT_BY_SEGMENT_SQL = f"""{_CUSTOMERS},
s AS (SELECT coalesce({_NORM.format(c='campaign_channel')}, 'unknown') AS campaign_channel,
             coalesce({_NORM.format(c='campaign_type')}, 'unknown') AS campaign_type, sent, opened
      FROM c WHERE sent IS NOT NULL AND opened IS NOT NULL),
a AS (SELECT campaign_channel, campaign_type,
             count(*) FILTER (WHERE sent = 1)::DOUBLE AS n1, count(*) FILTER (WHERE sent = 1 AND opened = 1)::DOUBLE AS o1,
             count(*) FILTER (WHERE sent = 0)::DOUBLE AS n0, count(*) FILTER (WHERE sent = 0 AND opened = 1)::DOUBLE AS o0
      FROM s GROUP BY ALL),
t AS (SELECT *, {_SEGMENT_CHI2} AS chi2 FROM a),
p AS (SELECT *, {erfc_sql('sqrt(chi2 / 2)')} AS p FROM t)
SELECT campaign_channel, campaign_type, n1::BIGINT AS contacted, o1::BIGINT AS contacted_opens, n0::BIGINT AS not_contacted,
       o0::BIGINT AS not_contacted_opens, o1 / nullif(n1, 0) - o0 / nullif(n0, 0) AS uplift, chi2,
       CASE WHEN chi2 IS NOT NULL THEN p END AS p_value, CASE WHEN chi2 IS NOT NULL THEN p < 0.05 END AS significant
FROM p"""


def _problem_sql(column: str) -> str:
    allowed, value = cs.ALLOWED_VALUES[column], column
    if isinstance(allowed, list):
        value = _NORM.format(c=column)
        fine = f"{value} IN ({', '.join(map(repr, allowed))})"
    else:
        fine = f"{column} BETWEEN {allowed[0]} AND {allowed[1]}" if allowed else "true"
    return f"""SELECT customer_id, '{column}' AS column_name, CASE WHEN {value} IS NULL THEN 'missing' ELSE 'invalid' END AS problem,
       CAST({column} AS VARCHAR) AS value FROM c WHERE {value} IS NULL OR NOT ({fine})"""


CAMPAIGN_VALIDATION_SQL = f"{_CUSTOMERS}\n" + "\nUNION ALL ".join(map(_problem_sql, cs.ALLOWED_VALUES))
