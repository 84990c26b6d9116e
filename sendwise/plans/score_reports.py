"""Reports over stored propensity scores: current scores, model quality and targeting.

Each function takes a Spark session and the directory holding the input
tables and returns a DataFrame.  A customer's score under a model is the score
of its latest ``scored_at`` row; customers repeated in the campaign table count
once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sendwise.operators import metrics, targeting
from sendwise.plans import tables
from sendwise.session import dataset_work_dir

FOREST = "forest_v3"


def latest_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current score of every (customer, model) pair."""
    return tables.current_scores(spark, tables_dir)


def predict_class(spark: SparkSession, tables_dir: str, model: str = FOREST) -> DataFrame:
    """Hard 0/1 prediction from each customer's current forest score (0.5 is class 0)."""
    cur = tables.current_scores(spark, tables_dir).filter(F.col("model_name") == model)
    return metrics.with_prediction(cur).select("customer_id", "score", "predicted")


def roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact tie-aware AUC of every stored model on contacted, labelled customers."""
    return metrics.roc_auc(tables.labelled_contacted_scores(spark, tables_dir))


def roc_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ROC points of every stored model, with the thinning flag."""
    return metrics.roc_curve(tables.labelled_contacted_scores(spark, tables_dir))


def roc_auc_binned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate AUC of every stored model from fixed score bins."""
    return metrics.roc_auc_binned(tables.labelled_contacted_scores(spark, tables_dir))


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Actual against predicted class counts per stored model."""
    rows = metrics.with_prediction(tables.labelled_contacted_scores(spark, tables_dir))
    return metrics.confusion_matrix(rows)


def classification_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision, recall, F1 and support per class and averaged, per stored model."""
    rows = metrics.with_prediction(tables.labelled_contacted_scores(spark, tables_dir))
    return metrics.classification_report(rows)


def model_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """AUC of all models on exactly the customers every model has scored."""
    rows = tables.labelled_contacted_scores(spark, tables_dir)
    all_models = tables.scores_raw(spark, tables_dir).select("model_name").distinct()
    n_models = all_models.count()
    common = rows.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_m")).filter(F.col("_m") == n_models)
    on_common = rows.join(common.select("customer_id"), "customer_id")
    aucs = metrics.roc_auc(on_common)
    n_common = common.count()
    out = all_models.join(aucs, "model_name", "left").select(
        "model_name", F.lit(n_common).cast("bigint").alias("rows"), "roc_auc"
    )
    return metrics.rank_by_auc(out)


def _ranked_population(spark: SparkSession, tables_dir: str, model: str, labelled_only: bool = False):
    scored = tables.scored_population(spark, tables_dir, model, labelled_only)
    ranked = targeting.rank_audience(scored)
    n = ranked.count()
    return ranked, n


def top_fraction(spark: SparkSession, tables_dir: str, model: str = FOREST, p: float = 0.3) -> DataFrame:
    """The top floor(p n) scored customers with their rank."""
    ranked, n = _ranked_population(spark, tables_dir, model)
    return targeting.top_fraction(ranked, n, p).select("customer_id", "score", "rank")


def audience_preview(spark: SparkSession, tables_dir: str, model: str = FOREST, p: float = 0.3) -> DataFrame:
    """The first twenty audience members with score and features."""
    scored = tables.scored_population(spark, tables_dir, model)
    best = scored.orderBy(F.col("score").desc(), "customer_id").limit(min(20, targeting.floor_size(p, scored.count())))
    place = F.row_number().over(Window.orderBy(F.col("score").desc(), "customer_id"))
    head = best.select("customer_id", place.alias("rank"), "score")
    cust = tables.campaign(
        spark,
        tables_dir,
        ("customer_id", "age", "income", "tenure", "last_purchase_days", "avg_order_value", "campaign_channel",
         "campaign_type"),
    )
    return F.broadcast(head).join(cust, "customer_id").select(
        "customer_id", "rank", "score", "age", "income", "tenure", "last_purchase_days", "avg_order_value",
        "campaign_channel", "campaign_type",
    )


def capture_rate(spark: SparkSession, tables_dir: str, model: str = FOREST, p: float = 0.3) -> DataFrame:
    """Share of all opens among scored customers that falls in the audience."""
    ranked, n = _ranked_population(spark, tables_dir, model)
    return targeting.capture(ranked, n, p)


def cost_benefit(spark: SparkSession, tables_dir: str, model: str = FOREST, p: float = 0.3) -> DataFrame:
    """Economics of contacting the audience, from labels and from scores."""
    ranked, n = _ranked_population(spark, tables_dir, model)
    return targeting.cost_benefit(ranked, n, p)


def capture_curve(spark: SparkSession, tables_dir: str, model: str = FOREST) -> DataFrame:
    """Capture rate at each targeting fraction from 10% to 50%."""
    ranked, n = _ranked_population(spark, tables_dir, model)
    return targeting.fraction_curve(ranked, n).select("fraction", "audience_size", "opens_in_audience", "capture_rate")


def profit_curve(spark: SparkSession, tables_dir: str, model: str = FOREST) -> DataFrame:
    """Expected profit at each targeting fraction, marking the most profitable one."""
    ranked, n = _ranked_population(spark, tables_dir, model)
    curve = targeting.fraction_curve(ranked, n).select(
        "fraction", F.col("audience_size").alias("sends"), F.col("opens_in_audience").alias("opens"), "profit"
    )
    best = curve.orderBy(F.col("profit").desc(), F.col("fraction").asc()).first()
    return curve.withColumn("best", F.col("fraction") == F.lit(best["fraction"]) if best else F.lit(False))


def top_fraction_by_quantile(spark: SparkSession, tables_dir: str, model: str = FOREST, q: float = 0.7) -> DataFrame:
    """Everyone whose current forest score reaches an approximate 70th percentile."""
    scored = tables.scored_population(spark, tables_dir, model)
    return targeting.quantile_audience(scored, q).select("customer_id", "score", "threshold")


def backtest_periods(spark: SparkSession, tables_dir: str, model: str = FOREST, p: float = 0.3) -> DataFrame:
    """Opens per (run, period): three random periods, then three model periods."""
    ranked, n = _ranked_population(spark, tables_dir, model)
    return targeting.backtest_periods(ranked, n, p)


def backtest_lift(spark: SparkSession, tables_dir: str, model: str = FOREST, p: float = 0.3) -> DataFrame:
    """Per-run lift of model over random targeting, and its mean."""
    ranked, n = _ranked_population(spark, tables_dir, model)
    return targeting.backtest_lift(targeting.backtest_periods(ranked, n, p))


def ab_compare(spark: SparkSession, tables_dir: str, model: str = FOREST, p: float = 0.3) -> DataFrame:
    """Random control arm against the model's top arm on labelled customers."""
    ranked, n = _ranked_population(spark, tables_dir, model, labelled_only=True)
    return targeting.ab_arms(ranked, n, p)


def chi_square(spark: SparkSession, tables_dir: str, model: str = FOREST, p: float = 0.3) -> DataFrame:
    """Yates-corrected chi-square test of the two arms."""
    ranked, n = _ranked_population(spark, tables_dir, model, labelled_only=True)
    return targeting.yates_chi_square(targeting.ab_arms(ranked, n, p))


def audience_targeting(
    spark: SparkSession,
    tables_dir: str,
    model: str = FOREST,
    p: float = 0.3,
    econ: targeting.Economics = targeting.Economics(),
    audience_path: str | None = None,
) -> DataFrame:
    """Decide whom to contact; write the audience and report size, capture and profit."""
    ranked, n = _ranked_population(spark, tables_dir, model)
    k = targeting.floor_size(p, n)
    target = audience_path or f"{dataset_work_dir(spark, tables_dir)}/audience/{model}"
    targeting.top_fraction(ranked, n, p).select("customer_id", "score", "rank").write.mode("overwrite").parquet(target)
    cap = targeting.capture(ranked, n, p)
    return cap.select(
        F.lit(n).cast("bigint").alias("scored"),
        "audience_size",
        "opens_in_audience",
        "total_opens",
        "capture_rate",
        econ.profit(F.col("opens_in_audience").cast("double"), F.lit(float(k))).alias("profit"),
    )



def live_test_assignment(spark: SparkSession, tables_dir: str, path: str | None = None, model: str = FOREST) -> DataFrame:
    """Assign scored customers to the arms of a live test, and write the assignment to ``path`` (by default a new folder)."""
    path = path or f"{dataset_work_dir(spark, tables_dir)}/live_tests/{uuid.uuid4().hex}"
    targeting.assign_test_arms(tables.scored_population(spark, tables_dir, model)).write.parquet(path)
    return spark.read.parquet(path)


def gains_table(spark: SparkSession, tables_dir: str, model: str = FOREST, groups: int = 10) -> DataFrame:
    """Per score decile (1 = best): customers, opens, open rate, cumulative capture and lift.

    Deciles follow the audience ranking (score descending, key ascending):
    rank r of n falls in group ceil(groups * r / n), so group sizes differ by
    at most one.  Lift is the group's open rate over the overall open rate.
    """
    ranked, n = _ranked_population(spark, tables_dir, model)
    group = F.ceil(F.lit(groups) * F.col("rank") / F.lit(max(n, 1))).cast("int")
    per = ranked.groupBy(group.alias("decile")).agg(
        F.count(F.lit(1)).alias("customers"),
        F.coalesce(F.sum("opened"), F.lit(0)).cast("bigint").alias("opens"),
        F.count("opened").alias("_labelled"),
    ).collect()
    total_opens = sum(r.opens for r in per)
    total_labelled = sum(r._labelled for r in per)
    overall = total_opens / total_labelled if total_labelled else None
    rows, cum = [], 0
    for r in sorted(per, key=lambda r: r.decile):
        cum += r.opens
        rate = r.opens / r._labelled if r._labelled else None
        rows.append(
            (
                r.decile,
                r.customers,
                r.opens,
                rate,
                cum / total_opens if total_opens else None,
                rate / overall if (rate is not None and overall) else None,
            )
        )
    schema = "decile int, customers bigint, opens bigint, open_rate double, cumulative_capture double, lift double"
    return spark.createDataFrame(rows, schema)


def score_calibration(spark: SparkSession, tables_dir: str, bins: int = 10) -> DataFrame:
    """Per model and score bin: rows, mean predicted probability and observed open rate."""
    rows = tables.labelled_contacted_scores(spark, tables_dir)
    b = F.least(F.floor(F.col("score") * bins), F.lit(bins - 1)).cast("int")
    return rows.groupBy("model_name", b.alias("bin")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("score").alias("mean_score"),
        F.avg(F.col("opened").cast("double")).alias("open_rate"),
    )


def auc_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly AUC of each model against the opens of campaign messages, and an alert where it has fallen.

    A message counts with the customer's latest score at the time of sending.
    Each month is compared with the model's first one by a one-sided test at the
    five percent level.
    """
    sent = tables.messages(spark, tables_dir).select("send_id", "customer_id", "sent_at", "opened")
    before = sent.join(tables.scores_raw(spark, tables_dir), "customer_id").where("scored_at <= sent_at")
    scored = before.groupBy("send_id", "model_name", "sent_at", "opened").agg(F.max_by("score", "scored_at").alias("score"))
    kind = F.struct("model_name", F.date_format("sent_at", "yyyy-MM").alias("month"))
    measured = metrics.auc_with_error(scored.where("score is not null").select(kind.alias("group"), "score", "opened"), "group")
    first = Window.partitionBy("group.model_name").orderBy("group.month")
    at_first = lambda name: F.first(name).over(first)
    apart = F.sqrt(at_first("standard_error") ** 2 + F.col("standard_error") ** 2)
    later = (F.row_number().over(first) > 1) & (apart > 0)
    return measured.select(
        "group.model_name", "group.month", (F.col("positives") + F.col("negatives")).alias("messages"), F.col("positives").alias("opens"),
        "roc_auc", "standard_error", F.when(later, (at_first("roc_auc") - F.col("roc_auc")) / apart).alias("z"),
    ).withColumn("alert", F.coalesce(F.col("z") > 1.645, F.lit(False)))


# Reference SQL (DuckDB dialect) over the input tables registered as views under
# their own names; the tests compare the Spark results with them.

_LATEST = """latest AS (
  SELECT customer_id, model_name, score, scored_at FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id, model_name ORDER BY scored_at DESC) AS rn
    FROM propensity_scores) WHERE rn = 1)"""
_CUST = "c AS (SELECT DISTINCT * FROM campaign_customers)"
_LABELLED = f"""WITH {_CUST}, {_LATEST},
rows AS (
  SELECT l.model_name, l.customer_id, l.score, c.opened FROM latest l JOIN c USING (customer_id)
  WHERE c.sent = 1 AND c.opened IS NOT NULL AND l.score IS NOT NULL)"""
_RANKED = f"""WITH {_CUST}, {_LATEST},
scored AS (
  SELECT l.customer_id, l.score, c.opened FROM latest l JOIN c USING (customer_id)
  WHERE l.model_name = 'forest_v3' AND l.score IS NOT NULL),
ranked AS (SELECT *, row_number() OVER (ORDER BY score DESC, customer_id) AS rank FROM scored),
n AS (SELECT count(*) AS n, CAST(floor(0.3::DOUBLE * count(*)) AS BIGINT) AS k FROM scored)"""


def _auc_sql(rows: str) -> str:
    return f"""
d AS (SELECT model_name, score, count(*) FILTER (WHERE opened = 1) AS pos, count(*) FILTER (WHERE opened = 0) AS neg
      FROM {rows} GROUP BY model_name, score),
cum AS (SELECT *, sum(neg) OVER (PARTITION BY model_name ORDER BY score
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS neg_below FROM d),
auc AS (SELECT model_name, CAST(sum(pos) AS BIGINT) AS positives, CAST(sum(neg) AS BIGINT) AS negatives,
               CASE WHEN sum(pos) > 0 AND sum(neg) > 0
                    THEN sum(pos * (coalesce(neg_below, 0) + neg / 2.0)) / (sum(pos)::DOUBLE * sum(neg)) END AS roc_auc
        FROM cum GROUP BY model_name)"""


LATEST_SCORES_SQL = f"WITH {_LATEST} SELECT * FROM latest"

PREDICT_CLASS_SQL = f"""WITH {_LATEST}
SELECT customer_id, score, CAST(CASE WHEN score IS NULL THEN NULL WHEN score > 0.5 THEN 1 ELSE 0 END AS INTEGER) AS predicted
FROM latest WHERE model_name = 'forest_v3'"""

ROC_AUC_SQL = f"""{_LABELLED},{_auc_sql('rows')}
SELECT * FROM auc"""

ROC_CURVE_SQL = f"""{_LABELLED},
d AS (SELECT model_name, score, count(*) FILTER (WHERE opened = 1) AS pos, count(*) FILTER (WHERE opened = 0) AS neg
      FROM rows GROUP BY model_name, score),
t AS (SELECT model_name, sum(pos) AS p, sum(neg) AS n, count(*) AS last FROM d GROUP BY model_name
      HAVING sum(pos) > 0 AND sum(neg) > 0),
pts AS (SELECT d.*, t.p, t.n, t.last,
             row_number() OVER (PARTITION BY d.model_name ORDER BY score DESC) AS point,
             sum(pos) OVER (PARTITION BY d.model_name ORDER BY score DESC) AS cp,
             sum(neg) OVER (PARTITION BY d.model_name ORDER BY score DESC) AS cn,
             lead(pos) OVER (PARTITION BY d.model_name ORDER BY score DESC) AS npos,
             lead(neg) OVER (PARTITION BY d.model_name ORDER BY score DESC) AS nneg
      FROM d JOIN t USING (model_name))
SELECT model_name, 0 AS point, CAST(NULL AS DOUBLE) AS threshold, 0.0 AS fpr, 0.0 AS tpr, true AS kept FROM t
UNION ALL
SELECT model_name, CAST(point AS INTEGER), score, cn / n, cp / p,
       NOT (point > 1 AND point < last AND pos = npos AND neg = nneg)
FROM pts"""

CONFUSION_MATRIX_SQL = f"""{_LABELLED},
m AS (SELECT DISTINCT model_name FROM rows),
cells AS (SELECT * FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) v(actual, predicted))
SELECT m.model_name, CAST(cells.actual AS INTEGER) AS actual, CAST(cells.predicted AS INTEGER) AS predicted,
       CAST((SELECT count(*) FROM rows r WHERE r.model_name = m.model_name AND r.opened = cells.actual
              AND (CASE WHEN r.score > 0.5 THEN 1 ELSE 0 END) = cells.predicted) AS BIGINT) AS count
FROM m, cells"""

CLASSIFICATION_REPORT_SQL = f"""{_LABELLED},
p AS (SELECT model_name, opened AS a, CASE WHEN score > 0.5 THEN 1 ELSE 0 END AS p FROM rows),
k AS (SELECT model_name,
        count(*) FILTER (WHERE a = 0 AND p = 0)::DOUBLE AS c00, count(*) FILTER (WHERE a = 0 AND p = 1)::DOUBLE AS c01,
        count(*) FILTER (WHERE a = 1 AND p = 0)::DOUBLE AS c10, count(*) FILTER (WHERE a = 1 AND p = 1)::DOUBLE AS c11
      FROM p GROUP BY model_name),
m AS (SELECT model_name, c00 + c01 AS s0, c10 + c11 AS s1, c00 + c01 + c10 + c11 AS n,
        coalesce(c00 / nullif(c00 + c10, 0), 0) AS p0, coalesce(c00 / nullif(c00 + c01, 0), 0) AS r0,
        coalesce(c11 / nullif(c11 + c01, 0), 0) AS p1, coalesce(c11 / nullif(c11 + c10, 0), 0) AS r1,
        coalesce((c00 + c11) / nullif(c00 + c01 + c10 + c11, 0), 0) AS acc FROM k),
f AS (SELECT *, coalesce(2 * p0 * r0 / nullif(p0 + r0, 0), 0) AS f0, coalesce(2 * p1 * r1 / nullif(p1 + r1, 0), 0) AS f1 FROM m)
SELECT model_name, '0' AS label, p0 AS precision, r0 AS recall, f0 AS f1, CAST(s0 AS BIGINT) AS support FROM f
UNION ALL SELECT model_name, '1', p1, r1, f1, CAST(s1 AS BIGINT) FROM f
UNION ALL SELECT model_name, 'accuracy', NULL, NULL, acc, CAST(n AS BIGINT) FROM f
UNION ALL SELECT model_name, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, CAST(n AS BIGINT) FROM f
UNION ALL SELECT model_name, 'weighted avg', (p0 * s0 + p1 * s1) / n, (r0 * s0 + r1 * s1) / n, (f0 * s0 + f1 * s1) / n,
                 CAST(n AS BIGINT) FROM f"""

MODEL_COMPARISON_SQL = f"""{_LABELLED},
models AS (SELECT DISTINCT model_name FROM propensity_scores),
common AS (SELECT customer_id FROM rows GROUP BY customer_id HAVING count(*) = (SELECT count(*) FROM models)),
crow AS (SELECT r.* FROM rows r JOIN common USING (customer_id)),{_auc_sql('crow')}
SELECT m.model_name, (SELECT count(*) FROM common) AS rows, a.roc_auc,
       CAST(rank() OVER (ORDER BY a.roc_auc DESC NULLS LAST) AS INTEGER) AS rank
FROM models m LEFT JOIN auc a USING (model_name)"""

TOP_FRACTION_SQL = f"""{_RANKED}
SELECT customer_id, score, rank FROM ranked WHERE rank <= (SELECT k FROM n)"""

AUDIENCE_PREVIEW_SQL = f"""{_RANKED}
SELECT r.customer_id, r.rank, r.score, c.age, c.income, c.tenure, c.last_purchase_days, c.avg_order_value,
       c.campaign_channel, c.campaign_type
FROM ranked r JOIN c USING (customer_id) WHERE r.rank <= least(20, (SELECT k FROM n))"""

CAPTURE_RATE_SQL = f"""{_RANKED}
SELECT (SELECT k FROM n) AS audience_size,
       CAST(coalesce(sum(opened) FILTER (WHERE rank <= (SELECT k FROM n)), 0) AS BIGINT) AS opens_in_audience,
       CAST(coalesce(sum(opened), 0) AS BIGINT) AS total_opens,
       (sum(opened) FILTER (WHERE rank <= (SELECT k FROM n)))::DOUBLE / nullif(sum(opened), 0) AS capture_rate
FROM ranked"""

COST_BENEFIT_SQL = f"""{_RANKED},
o AS (SELECT coalesce(sum(opened) FILTER (WHERE rank <= (SELECT k FROM n)), 0)::DOUBLE AS ol,
             coalesce(sum(score) FILTER (WHERE rank <= (SELECT k FROM n)), 0)::DOUBLE AS os FROM ranked),
m AS (SELECT 'labels' AS mode, ol AS opens FROM o UNION ALL SELECT 'scores', os FROM o)
SELECT mode, (SELECT k FROM n) AS sends, opens, opens * 0.1 AS conversions, opens * 0.1 * 100 AS revenue,
       (SELECT k FROM n) * 0.05 AS cost, opens * 0.1 * 100 - (SELECT k FROM n) * 0.05 AS profit
FROM m"""

_FRACTIONS = """f AS (SELECT CAST(x AS DOUBLE) / 100 AS fraction,
              CAST(floor((CAST(x AS DOUBLE) / 100) * (SELECT n FROM n)) AS BIGINT) AS k
            FROM range(10, 55, 5) t(x))"""

CAPTURE_CURVE_SQL = f"""{_RANKED}, {_FRACTIONS}
SELECT f.fraction, f.k AS audience_size,
       CAST(coalesce((SELECT sum(opened) FROM ranked WHERE rank <= f.k), 0) AS BIGINT) AS opens_in_audience,
       (SELECT sum(opened) FROM ranked WHERE rank <= f.k)::DOUBLE / nullif((SELECT sum(opened) FROM ranked), 0) AS capture_rate
FROM f"""

PROFIT_CURVE_SQL = f"""{_RANKED}, {_FRACTIONS},
p AS (SELECT f.fraction, f.k AS sends,
             CAST(coalesce((SELECT sum(opened) FROM ranked WHERE rank <= f.k), 0) AS BIGINT) AS opens FROM f),
q AS (SELECT *, opens * 0.1 * 100 - sends * 0.05 AS profit FROM p)
SELECT fraction, sends, opens, profit,
       row_number() OVER (ORDER BY profit DESC, fraction) = 1 AS best
FROM q"""

AUDIENCE_TARGETING_SQL = f"""{_RANKED}
SELECT (SELECT n FROM n) AS scored, (SELECT k FROM n) AS audience_size,
       CAST(coalesce(sum(opened) FILTER (WHERE rank <= (SELECT k FROM n)), 0) AS BIGINT) AS opens_in_audience,
       CAST(coalesce(sum(opened), 0) AS BIGINT) AS total_opens,
       (sum(opened) FILTER (WHERE rank <= (SELECT k FROM n)))::DOUBLE / nullif(sum(opened), 0) AS capture_rate,
       coalesce(sum(opened) FILTER (WHERE rank <= (SELECT k FROM n)), 0) * 0.1 * 100 - (SELECT k FROM n) * 0.05 AS profit
FROM ranked"""

_DRAW_U = (
    "(('0x' || substr(md5('42:' || salt || ':' || CAST(customer_id AS VARCHAR)), 1, 13))::BIGINT"
    " / 4503599627370496::DOUBLE)"
)

BACKTEST_PERIODS_SQL = f"""{_RANKED},
draws AS (SELECT r, t, 'backtest:' || r || ':' || t AS salt FROM range(0, 10) a(r), range(0, 3) b(t)),
picks AS (
  SELECT d.r, d.t, s.opened,
         row_number() OVER (PARTITION BY d.r, d.t ORDER BY {_DRAW_U}, s.customer_id) AS rn
  FROM draws d, ranked s),
rand AS (SELECT r, t, count(*) AS selected, coalesce(sum(opened), 0) AS opens FROM picks
         WHERE rn <= round_even(0.3::DOUBLE * (SELECT n FROM n), 0) GROUP BY r, t),
model AS (SELECT coalesce(sum(opened), 0) AS opens FROM ranked WHERE rank <= (SELECT k FROM n)),
grid AS (SELECT CAST(a.r AS INTEGER) AS run, CAST(b.t AS INTEGER) AS period FROM range(0, 10) a(r), range(0, 6) b(t))
SELECT g.run, g.period, CASE WHEN g.period < 3 THEN 'random' ELSE 'model' END AS strategy,
       CAST(CASE WHEN g.period < 3 THEN coalesce(rand.selected, 0) ELSE (SELECT k FROM n) END AS BIGINT) AS selected,
       CAST(CASE WHEN g.period < 3 THEN coalesce(rand.opens, 0) ELSE (SELECT opens FROM model) END AS BIGINT) AS opens
FROM grid g LEFT JOIN rand ON rand.r = g.run AND rand.t = g.period"""

BACKTEST_LIFT_SQL = f"""WITH periods AS ({BACKTEST_PERIODS_SQL}),
per_run AS (SELECT run, CAST(sum(opens) FILTER (WHERE strategy = 'random') AS BIGINT) AS random_opens,
                   CAST(sum(opens) FILTER (WHERE strategy = 'model') AS BIGINT) AS model_opens FROM periods GROUP BY run),
l AS (SELECT *, CASE WHEN random_opens > 0 THEN (model_opens::DOUBLE / random_opens - 1) * 100 END AS lift_pct FROM per_run)
SELECT run, random_opens, model_opens, lift_pct, coalesce((SELECT avg(lift_pct) FROM l), 0.0) AS mean_lift_pct FROM l"""

_AB = f"""WITH {_CUST}, {_LATEST},
pop AS (
  SELECT l.customer_id, l.score, c.opened FROM latest l JOIN c USING (customer_id)
  WHERE l.model_name = 'forest_v3' AND l.score IS NOT NULL AND c.opened IS NOT NULL),
n AS (SELECT count(*) AS n FROM pop),
ranked AS (
  SELECT *, row_number() OVER (ORDER BY score DESC, customer_id) AS mrank,
         row_number() OVER (ORDER BY {_DRAW_U.replace("salt", "'ab_control'")}, customer_id) AS crank
  FROM pop),
flags AS (
  SELECT opened, crank <= round_even(0.3::DOUBLE * (SELECT n FROM n), 0) AS ctl,
         mrank <= floor(0.3::DOUBLE * (SELECT n FROM n)) AS mdl FROM ranked),
arms AS (
  SELECT CAST(count(*) FILTER (WHERE ctl) AS BIGINT) AS control_size,
         CAST(coalesce(sum(opened) FILTER (WHERE ctl), 0) AS BIGINT) AS control_opens,
         CAST(count(*) FILTER (WHERE mdl) AS BIGINT) AS model_size,
         CAST(coalesce(sum(opened) FILTER (WHERE mdl), 0) AS BIGINT) AS model_opens,
         CAST(count(*) FILTER (WHERE ctl AND mdl) AS BIGINT) AS overlap FROM flags)"""

AB_COMPARE_SQL = f"""{_AB}
SELECT *, CASE WHEN control_opens > 0 THEN model_opens::DOUBLE / control_opens - 1 END AS lift FROM arms"""


def _chi_sql() -> str:
    from sendwise.functions.stats import erfc_sql

    a, b = "control_opens::DOUBLE", "(control_size - control_opens)::DOUBLE"
    c, d = "model_opens::DOUBLE", "(model_size - model_opens)::DOUBLE"
    n = f"({a} + {b} + {c} + {d})"
    den = f"(({a} + {b}) * ({c} + {d}) * ({a} + {c}) * ({b} + {d}))"
    chi = f"(CASE WHEN {den} > 0 THEN {n} * pow(greatest(abs({a} * {d} - {b} * {c}) - {n} / 2, 0), 2) / {den} END)"
    p = erfc_sql(f"sqrt({chi} / 2)")
    share_c = f"({a} / nullif({a} + {b}, 0))"
    share_m = f"({c} / nullif({c} + {d}, 0))"
    return f"""{_AB}
SELECT control_opens, control_size, model_opens, model_size, {chi} AS chi2, {p} AS p_value, {p} < 0.05 AS significant,
       CASE WHEN {share_m} > {share_c} THEN 'gain' WHEN {share_m} < {share_c} THEN 'loss' ELSE 'none' END AS direction
FROM arms"""


CHI_SQUARE_SQL = _chi_sql()

GAINS_TABLE_SQL = f"""{_RANKED},
g AS (SELECT CAST(ceil(10 * rank / (SELECT n FROM n)::DOUBLE) AS INTEGER) AS decile, opened FROM ranked),
d AS (SELECT decile, count(*) AS customers, CAST(coalesce(sum(opened), 0) AS BIGINT) AS opens,
             count(opened) AS labelled FROM g GROUP BY decile),
t AS (SELECT sum(opens) AS o, sum(labelled) AS l FROM d)
SELECT decile, customers, opens, opens::DOUBLE / nullif(labelled, 0) AS open_rate,
       sum(opens) OVER (ORDER BY decile)::DOUBLE / nullif((SELECT o FROM t), 0) AS cumulative_capture,
       (opens::DOUBLE / nullif(labelled, 0)) / nullif((SELECT o FROM t)::DOUBLE / nullif((SELECT l FROM t), 0), 0) AS lift
FROM d"""

SCORE_CALIBRATION_SQL = f"""{_LABELLED}
SELECT model_name, CAST(least(floor(score * 10), 9) AS INTEGER) AS bin, count(*) AS rows, avg(score) AS mean_score,
       avg(opened::DOUBLE) AS open_rate
FROM rows GROUP BY model_name, CAST(least(floor(score * 10), 9) AS INTEGER)"""

LIVE_TEST_ASSIGNMENT_SQL = f"""{_RANKED},
u AS (SELECT customer_id, score, row_number() OVER (ORDER BY {_DRAW_U.replace('salt', "'test-arm'")}, customer_id) AS r FROM scored),
a AS (SELECT customer_id, score, CASE WHEN r <= (SELECT n FROM n) // 2 THEN 'model' ELSE 'control' END AS arm FROM u),
o AS (SELECT *, count(*) OVER (PARTITION BY arm) AS m,
             row_number() OVER (PARTITION BY arm ORDER BY CASE WHEN arm = 'model' THEN -score
                                ELSE {_DRAW_U.replace('salt', "'test-send'")} END, customer_id) AS place FROM a)
SELECT customer_id, arm, score, place <= floor(0.3::DOUBLE * m) AS send FROM o"""

AUC_ALERTS_SQL = """WITH r AS (
  SELECT s.send_id, s.customer_id, s.sent_at, CAST(coalesce(bool_or(o.opened_at >= s.sent_at), false) AS INT) AS opened
  FROM campaign_sends s LEFT JOIN campaign_opens o USING (send_id) GROUP BY ALL),
m AS (SELECT p.model_name, strftime(r.sent_at, '%Y-%m') AS month, r.send_id, r.opened, p.score
      FROM r JOIN propensity_scores p ON p.customer_id = r.customer_id AND p.scored_at <= r.sent_at
      QUALIFY row_number() OVER (PARTITION BY r.send_id, p.model_name ORDER BY p.scored_at DESC) = 1),
s AS (SELECT * FROM m WHERE score IS NOT NULL),
pairs AS (SELECT a.model_name, a.month, a.send_id AS x, b.send_id AS y,
            CASE WHEN a.score > b.score THEN 1.0 WHEN a.score = b.score THEN 0.5 ELSE 0.0 END AS won
          FROM s a JOIN s b ON a.model_name = b.model_name AND a.month = b.month AND a.opened = 1 AND b.opened = 0),
px AS (SELECT model_name, month, var_samp(v) AS v, count(*) AS p FROM
         (SELECT model_name, month, x, avg(won) AS v FROM pairs GROUP BY ALL) GROUP BY ALL),
py AS (SELECT model_name, month, var_samp(v) AS w, count(*) AS n FROM
         (SELECT model_name, month, y, avg(won) AS v FROM pairs GROUP BY ALL) GROUP BY ALL),
e AS (SELECT model_name, month, p + n AS messages, p AS opens, roc_auc, sqrt(v / p + w / n) AS standard_error
      FROM (SELECT model_name, month, avg(won) AS roc_auc FROM pairs GROUP BY ALL)
      JOIN px USING (model_name, month) JOIN py USING (model_name, month) WHERE p >= 2 AND n >= 2),
z AS (SELECT *, CASE WHEN row_number() OVER f > 1 THEN (first(roc_auc) OVER f - roc_auc)
                  / nullif(sqrt(first(standard_error) OVER f ** 2 + standard_error ** 2), 0) END AS z
      FROM e WINDOW f AS (PARTITION BY model_name ORDER BY month))
SELECT *, coalesce(z > 1.645, false) AS alert FROM z"""
