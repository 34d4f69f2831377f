"""Quality rules with cutoffs calibrated to bound the false rejection rate.

Two base rules always apply. The remaining rules are fixed in advance except for one factor per stratum that scales
all their limits, so every label can serve as held-out data for that factor. This is "Learn then Test" (Angelopoulos
et al., 2021). Factors are tested from lenient to strict with the exact binomial test until one fails; fixed-sequence
testing needs no multiple-testing correction. The significance level is split across strata (Bonferroni). The bound
then holds simultaneously for all passing factors, so the same labels can select the one with the fewest errors.

Only built-in Spark functions are used. Texts are read once, and only their counts are shuffled.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logwake.llm.binomial import is_rate_below, clopper_pearson_upper_bound
from logwake.llm.decisions import anti_join
from logwake.llm.expressions import row_key
from logwake.llm.quality_signals import compute_quality_signals
from logwake.options import OptionError
from logwake.sources.folders import materialised, scratch_folder

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Candidate scale factors are 2 ** (step / 8), ranging from 1/8 to 32.
_STEPS_PER_DOUBLING = 8
_STRICTEST_STEP, _MOST_LENIENT_STEP = -24, 40


@dataclass(frozen=True)
class QualityRule:
    """A rule that rejects documents whose ``signal`` exceeds the scaled ``limit``.

    ``signal`` is a SQL expression over the columns returned by ``compute_quality_signals``.
    """

    name: str
    signal: str
    limit: float


RULES = (
    QualityRule("symbols", "try_divide(n_symbols, n_words)", 0.1),
    QualityRule("capitals", "try_divide(n_capitals, n_letters)", 0.2),
    QualityRule("non_letters", "1 - try_divide(n_letters, word_chars)", 0.25),
    QualityRule("duplicate_lines", "try_divide(n_dup_lines, n_lines)", 0.4),
    QualityRule("repeated_words", "try_divide(n_repeat_words, n_words)", 0.3),
)


@dataclass(frozen=True)
class CalibrationConfig:
    """Settings for cutoff calibration.

    With the given ``confidence``, ``rules`` reject at most ``max_false_rejection`` of the good documents in every
    stratum, where a stratum is one value of the column named by ``stratum``. The rate is measured over documents that
    pass the base rules, and labels must be a random sample within each stratum. Strata with too few good labels to
    calibrate are merged into the null stratum, for which the guarantee holds in aggregate. If ``merge_thin`` is
    disabled, ``rules`` reject nothing in those strata.
    """

    stratum: str = "lang"
    max_false_rejection: float = 0.05
    confidence: float = 0.95
    merge_thin: bool = True
    rules: tuple[QualityRule, ...] = RULES

    def __post_init__(self) -> None:
        if not (0 < self.max_false_rejection < 1 and 0.5 < self.confidence < 1):
            raise OptionError(
                "max_false_rejection must lie between 0 and 1, and confidence between 0.5 and 1"
            )
        if not self.rules or any(rule.limit <= 0 for rule in self.rules):
            raise OptionError("there must be rules, and their limits must be positive")

    def labels_needed(self, alpha: float) -> int:
        """Return the minimum number of good labels needed to pass a test at significance level ``alpha``."""
        return math.ceil(math.log(alpha) / math.log1p(-self.max_false_rejection))


def evaluate_quality(
    documents: DataFrame,
    labels: DataFrame,
    config: CalibrationConfig = CalibrationConfig(),
) -> DataFrame:
    """Calibrate the quality rules on ``labels`` and evaluate every document.

    Returns ``doc_id``, ``stratum``, the counts from ``compute_quality_signals``, ``base_failed``, ``kept`` and
    ``failed_rules`` for each row. Null or empty text fails the base rules. Rows are evaluated on text and stratum
    alone, so null and duplicate ids are allowed. Without usable labels, only the base rules apply. Other input
    columns are ignored.
    """
    signals = materialised(_compute_stratified_signals(documents, config).drop("key"))
    return apply_quality_rules(
        signals, calibrate_cutoffs(signals, labels, config), config
    )


def drop_low_quality(
    documents: DataFrame,
    labels: DataFrame,
    config: CalibrationConfig = CalibrationConfig(),
) -> DataFrame:
    """Drop the documents that ``evaluate_quality`` rejects, preserving all input columns."""
    with scratch_folder(documents.sparkSession) as scratch_dir:
        signals = materialised(
            _compute_stratified_signals(documents, config), scratch_dir
        )
        quality_df = apply_quality_rules(
            signals, calibrate_cutoffs(signals, labels, config), config
        )
        rejected_keys = materialised(
            quality_df.where(~F.col("kept")).select("key").distinct()
        )
    return anti_join(documents, row_key("text", config.stratum), rejected_keys)


def calibrate_cutoffs(
    signals: DataFrame,
    labels: DataFrame,
    config: CalibrationConfig = CalibrationConfig(),
) -> DataFrame:
    """Select the ``step`` and rule ``cutoffs`` for each labelled ``stratum``; both are null if no factor passes.

    Also returns ``n_good``, ``n_good_rejected`` and ``risk_bound``, the exact upper bound on the false rejection rate.
    ``signals`` must contain ``doc_id``, ``stratum`` and the quality counts. A document is good if any of its labels has
    ``quality`` 1. Null labels are ignored, and duplicate rows count once.
    """
    label_counts, alpha = _count_labels_by_level(signals, labels, config)
    is_rejected = F.col("level") > F.col("step")
    step_stats = (
        label_counts.withColumn(
            "step",
            F.explode(F.sequence(F.lit(_STRICTEST_STEP), F.lit(_MOST_LENIENT_STEP))),
        )
        .groupBy("stratum", "step")
        .agg(
            F.sum("good").alias("n_good"),
            F.sum(F.when(is_rejected, F.col("good")).otherwise(0)).alias(
                "n_good_rejected"
            ),
            F.sum(F.when(is_rejected, F.col("good")).otherwise(F.col("bad"))).alias(
                "mistakes"
            ),
        )
    )
    # Rejections are monotonic in strictness, so the passing steps are exactly those before the first failure.
    binomial_counts = F.col("n_good_rejected"), F.col("n_good")
    passes_test = is_rate_below(*binomial_counts, config.max_false_rejection, alpha)
    passing_steps = F.sort_array(
        F.collect_list(
            F.when(passes_test, F.struct("mistakes", "step", "n_good_rejected"))
        )
    )
    strata = step_stats.groupBy("stratum", "n_good").agg(passing_steps.alias("safe"))

    # Break ties with the middle step, which leaves the widest margin to both good and bad documents.
    best_steps = F.filter(
        "safe", lambda candidate: candidate["mistakes"] == F.get("safe", 0)["mistakes"]
    )
    selected = F.get(best_steps, F.shiftright(F.size(best_steps), 1))
    strata = strata.select(
        "stratum",
        "n_good",
        *(selected[name].alias(name) for name in ("n_good_rejected", "step")),
    )
    scale_factor = F.pow(2, F.col("step") / _STEPS_PER_DOUBLING)
    cutoffs = F.struct(
        *((scale_factor * rule.limit).alias(rule.name) for rule in config.rules)
    )
    results = {
        "cutoffs": cutoffs,
        "risk_bound": clopper_pearson_upper_bound(*binomial_counts, alpha),
    }
    return materialised(
        strata.withColumns(
            {name: F.when(F.isnotnull("step"), results[name]) for name in results}
        )
    )


def apply_quality_rules(
    signals: DataFrame,
    cutoffs: DataFrame,
    config: CalibrationConfig = CalibrationConfig(),
) -> DataFrame:
    """Add ``base_failed``, ``kept`` and ``failed_rules``. ``cutoffs`` may have been calibrated on another corpus."""
    pooled_row = cutoffs.where(F.isnull("stratum")).first()
    # Spark broadcasts this materialised table if it is small, and otherwise splits the partitions of skewed strata.
    stratum_steps = cutoffs.select("stratum", F.struct("step").alias("own"))
    is_pooled = F.isnull("own") if config.merge_thin else F.isnull("stratum")
    step = F.when(
        is_pooled, F.lit(pooled_row["step"] if pooled_row else None)
    ).otherwise(F.col("own.step"))

    failed_rules = F.concat_ws(
        ",",
        *(
            F.when(_strictest_passing_step(rule) > step, rule.name)
            for rule in config.rules
        ),
    )
    return signals.join(stratum_steps, "stratum", "left").select(
        *signals.columns,
        _fails_base_rules().alias("base_failed"),
        (~_fails_base_rules() & (failed_rules == "")).alias("kept"),
        failed_rules.alias("failed_rules"),
    )


def _compute_stratified_signals(
    documents: DataFrame, config: CalibrationConfig
) -> DataFrame:
    stratum = F.col(config.stratum).cast("string")
    return compute_quality_signals(
        documents,
        doc_id=F.col("doc_id"),
        stratum=stratum,
        key=row_key("text", config.stratum),
    )


def _fails_base_rules() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    )


def _strictest_passing_step(rule: QualityRule) -> Column:
    """Return the strictest step at which a document passes the rule."""
    return F.greatest(
        F.ceil(_STEPS_PER_DOUBLING * F.log2(F.expr(rule.signal) / rule.limit)),
        F.lit(_STRICTEST_STEP),
    )


def _count_labels_by_level(
    signals: DataFrame, labels: DataFrame, config: CalibrationConfig
) -> tuple[DataFrame, float]:
    """Return ``good`` and ``bad`` document counts by ``stratum`` and ``level``, and the per-stratum alpha."""
    doc_labels = (
        labels.groupBy("doc_id")
        .agg((F.max(F.col("quality").cast("int")) == 1).alias("is_good"))
        .dropna()
    )
    level = F.array_max(F.array(*map(_strictest_passing_step, config.rules))).alias(
        "level"
    )
    candidates = (
        signals.where(~_fails_base_rules())
        .select("doc_id", "stratum", level)
        .distinct()
    )
    label_counts = materialised(
        candidates.join(doc_labels, "doc_id")
        .groupBy("stratum", "level")
        .agg(
            F.count_if("is_good").alias("good"),
            F.count_if(~F.col("is_good")).alias("bad"),
        )
        .withColumn("n_good", F.sum("good").over(Window.partitionBy("stratum")))
    )
    # The Bonferroni correction skips strata too small to pass even uncorrected, and adds one for the null stratum.
    eligible_df = label_counts.where(
        F.col("n_good") >= config.labels_needed(1 - config.confidence)
    )
    alpha = (1 - config.confidence) / (
        eligible_df.agg(F.count_distinct("stratum")).first()[0] + 1
    )
    if config.merge_thin:
        has_enough_labels = F.col("n_good") >= config.labels_needed(alpha)
        label_counts = label_counts.withColumn(
            "stratum", F.when(has_enough_labels, F.col("stratum"))
        )
    return label_counts, alpha
