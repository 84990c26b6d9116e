"""Feature preprocessing: z-scores with the population deviation and one-hot indicators.

The fitted state (five means, five scales, the category lists) is tiny, so it
is learned with one aggregate and then written into a ``SQLTransformer``
statement with exact double literals.  The fitted stage is therefore a plain
JVM transformer: it runs inside whole-stage codegen, persists with the rest of
a ``PipelineModel``, and scores a stream exactly as it scores a batch.

Categories are trimmed and lower-cased before matching.  The first category
of each sorted list is dropped (it is the all-zero case), and null or unknown
values give zeros in every indicator of their column.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sendwise.sources.campaign import CATEGORICAL_FEATURES, NUMERIC_FEATURES

# The known category values of each categorical column, sorted ascending.
KNOWN_CATEGORIES = {
    "campaign_channel": ("email", "push", "social"),
    "campaign_type": ("informational", "loyalty", "promotional"),
}
FEATURES_COL = "features"
_TRIM_SQL = "lower(regexp_replace({c}, '^\\\\s+|\\\\s+$', ''))"


# More learned values than this are free text, not categories.
MAX_CATEGORIES = 1000


def _slit(text: str) -> str:
    """A SQL string literal."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def _column(name: str) -> str:
    """A column name for an encoded feature; dots and backticks of learned categories would be read as syntax."""
    return "_f_" + name.replace(".", "\u00b7").replace("`", "\u02cb")


def _dlit(x: float) -> str:
    """A SQL double literal that parses back to exactly ``x``."""
    return f"CAST('{float(x)!r}' AS DOUBLE)"


@dataclass
class PreprocessorState:
    """Learned statistics of the preprocessor."""

    means: dict[str, float | None]
    scales: dict[str, float]
    categories: dict[str, tuple[str, ...]] = field(default_factory=lambda: dict(KNOWN_CATEGORIES))
    numeric: tuple[str, ...] = NUMERIC_FEATURES
    categorical: tuple[str, ...] = CATEGORICAL_FEATURES
    # Numeric columns in which a missing value counts as the learned mean.
    filled: tuple[str, ...] = ()

    def indicator_names(self) -> list[str]:
        return [f"{c}_{v}" for c in self.categorical for v in self.categories[c][1:]]

    def output_names(self) -> list[str]:
        """Encoded feature names in model order: numerics, then indicators."""
        return list(self.numeric) + self.indicator_names()

    def source_of(self) -> dict[str, str]:
        out = {n: n for n in self.numeric}
        for c in self.categorical:
            for v in self.categories[c][1:]:
                out[f"{c}_{v}"] = c
        return out

    def expressions(self) -> dict[str, str]:
        """SQL expression of every encoded feature, by output name."""
        exprs: dict[str, str] = {}
        for c in self.numeric:
            mean = self.means.get(c)
            if mean is None:
                exprs[c] = "CAST(NULL AS DOUBLE)"
            else:
                exprs[c] = f"((CAST(`{c}` AS DOUBLE) - {_dlit(mean)}) / {_dlit(self.scales[c])})"
            if c in self.filled:
                exprs[c] = f"COALESCE({exprs[c]}, {_dlit(0.0)})"
        for c in self.categorical:
            norm = _TRIM_SQL.format(c=f"`{c}`")
            for v in self.categories[c][1:]:
                exprs[f"{c}_{v}"] = f"CASE WHEN {norm} = {_slit(v)} THEN 1 ELSE 0 END"
        return exprs

    def apply(self, df: DataFrame, prefix: str = "") -> DataFrame:
        """Add the encoded features as columns named ``prefix + name``."""
        return df.withColumns({prefix + k: F.expr(v) for k, v in self.expressions().items()})

    def transformer(self, features_col: str = FEATURES_COL) -> PipelineModel:
        """The fitted stage: SQL encoding followed by vector assembly.

        Nulls pass through the assembler as NaN so rows are never dropped;
        scoring turns the probability of such rows into null.
        """
        cols = ", ".join(f"{v} AS `{_column(k)}`" for k, v in self.expressions().items())
        sql = SQLTransformer(statement=f"SELECT *, {cols} FROM __THIS__")
        assembler = VectorAssembler(
            inputCols=[_column(k) for k in self.output_names()], outputCol=features_col, handleInvalid="keep"
        )
        return PipelineModel(stages=[sql, assembler])


def fit_preprocessor(
    df: DataFrame,
    numeric=NUMERIC_FEATURES,
    categorical=CATEGORICAL_FEATURES,
    categories: dict[str, tuple[str, ...]] | str | None = None,
    filled=(),
) -> PreprocessorState:
    """Learn means and population deviations (0 -> 1) on ``df``; fix category lists.

    With ``categories=None`` the known lists are used; pass ``"learn"`` to take
    the sorted distinct normalised values of ``df`` instead.  A missing value of
    a ``filled`` column counts as its mean.
    """
    aggs = [F.count("*")]
    for c in numeric:
        aggs += [F.avg(F.col(c).cast("double")).alias(f"m_{c}"), F.stddev_pop(F.col(c).cast("double")).alias(f"s_{c}")]
    row = df.agg(*aggs).collect()[0]
    means = {c: row[f"m_{c}"] for c in numeric}
    scales = {c: (row[f"s_{c}"] if row[f"s_{c}"] not in (None, 0.0) else 1.0) for c in numeric}
    if categories == "learn":
        learned = {}
        for c in categorical:
            norm = F.expr(_TRIM_SQL.format(c=f"`{c}`"))
            values = df.select(norm.alias("v")).filter(F.col("v").isNotNull() & (F.col("v") != "")).distinct().take(MAX_CATEGORIES + 1)
            if len(values) > MAX_CATEGORIES:
                raise ValueError(f"{c} has more than {MAX_CATEGORIES} values; it is no category column")
            learned[c] = tuple(sorted(r["v"] for r in values))
        cats = learned
    else:
        cats = dict(categories or KNOWN_CATEGORIES)
    return PreprocessorState(means, scales, cats, tuple(numeric), tuple(categorical), tuple(filled))


def require_seen(df: DataFrame, categories: dict[str, tuple[str, ...]]) -> None:
    """Raise ``ValueError`` naming category values of ``df`` that are not in the learned lists."""
    unseen = []
    for c, known in categories.items():
        norm = F.expr(_TRIM_SQL.format(c=f"`{c}`"))
        other = df.select(norm.alias("v")).where((F.col("v") != "") & ~F.col("v").isin(*known)).distinct().take(MAX_CATEGORIES)
        unseen += [f"{c} {r['v']!r}" for r in sorted(other)]
    if unseen:
        raise ValueError(f"categories not seen in training: {', '.join(unseen)}")


class ScaleEncode(Estimator):
    """Estimator form of the preprocessor, for use inside ``Pipeline`` and cross-validation.

    Fitting returns the JVM-persistable transformer of ``PreprocessorState``,
    so a fitted pipeline can be saved and loaded without this class.
    """

    def __init__(self, categories: dict[str, tuple[str, ...]] | None = None, features_col: str = FEATURES_COL):
        super().__init__()
        self._categories = categories
        self._features_col = features_col

    def _fit(self, dataset: DataFrame) -> PipelineModel:
        state = fit_preprocessor(dataset, categories=self._categories)
        return state.transformer(self._features_col)

    def copy(self, extra=None):
        that = super().copy(extra)
        that._categories = self._categories
        that._features_col = self._features_col
        return that


def one_hot(df: DataFrame, key: str = "customer_id") -> DataFrame:
    """Indicator columns of the known categories, first level dropped, unknowns all zero."""
    state = PreprocessorState(means={}, scales={}, numeric=())
    return state.apply(df).select(key, *state.indicator_names())


def rule_points(df: DataFrame, preset: str = "main") -> DataFrame:
    """Capped additive open probability of the synthetic label rule, in percentage points."""
    base, recent, rich, email, promo, cap = RULE_PRESETS[preset]
    channel = F.expr(_TRIM_SQL.format(c="campaign_channel"))
    ctype = F.expr(_TRIM_SQL.format(c="campaign_type"))

    def add(cond, pts):
        return F.when(F.coalesce(cond, F.lit(False)), F.lit(pts)).otherwise(F.lit(0))

    points = (
        F.lit(base)
        + add(F.col("last_purchase_days") < 60, recent)
        + add(F.col("income") > 60000, rich)
        + add(channel == "email", email)
        + add(ctype == "promotional", promo)
    )
    return df.withColumn("open_points", F.least(F.lit(cap), points).cast("int")).withColumn(
        "open_prob", F.col("open_points") / F.lit(100.0)
    )


# Label rule presets, in percentage points:
# (base, last_purchase_days < 60, income > 60000, channel email, type promotional, cap)
RULE_PRESETS = {
    "main": (5, 40, 20, 25, 15, 95),
    "notebook": (10, 20, 10, 15, 10, 90),
}
