"""Predict which unapproved disciplines are likely to be approved soon.

The change log is replayed to build snapshots at several earlier dates whose outcomes are known by
the cut-off. Each discipline that was unapproved in a snapshot is one training example. Features
are coarse, so the examples aggregate into a few hundred weighted rows, and the logistic regression
iterates over those rather than over the log.
"""

from datetime import datetime, timedelta

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    floor,
    inline,
    isnotnull,
    lit,
    log2,
    struct,
    when,
)

from syllabase import scratch
from syllabase.functions.rules import is_annotated, is_approved
from syllabase.functions.time import seconds_to_days, seconds_between
from syllabase.operators.keyed import union_by_name
from syllabase.sources.feeds import DISCIPLINE_LOG, LOG_ORDER
from syllabase.sources.landing import Landing

CUT_OFF = datetime(2023, 11, 1)
HORIZON = timedelta(days=90)
REPLAYS, REPLAY_STEP = 6, timedelta(days=30)

# One-hot encoded statuses: in review, in rework, in progress, archived.
_STATUSES = ("EX", "RE", "WK", "AR")
_FEATURES = [
    *[f"is_{status}" for status in _STATUSES],
    "is_annotated",
    "was_approved",
    "idle_scale",
    "activity_scale",
]


def train(
    change_log: DataFrame,
    cut_off: datetime,
    horizon: timedelta = HORIZON,
    replays: int = REPLAYS,
    model_folder: str | None = None,
) -> PipelineModel:
    """Fit the model on outcomes known before `cut_off` and save it to a new folder.

    Training uses `replays` snapshots, 30 days apart, which caps the examples per discipline.
    """
    snapshot_dates = [cut_off - horizon - REPLAY_STEP * i for i in range(replays)]
    examples = _build_labeled_features(change_log, snapshot_dates, cut_off, horizon)
    weighted = examples.groupBy(*_FEATURES, "label").agg(count("*").alias("weight"))
    # Add an all-zero example per class so the fit is defined for empty or single-class data.
    prior = change_log.sparkSession.range(2).select(
        col("id").alias("label"), lit(1).alias("weight")
    )
    # Feature cardinality bounds the row count. One sorted partition makes the fit deterministic.
    weighted = (
        union_by_name([weighted, prior])
        .fillna(0)
        .repartition(1)
        .sortWithinPartitions(weighted.columns)
    )
    regression = LogisticRegression(weightCol="weight", regParam=1e-3, tol=1e-4)
    stages = [VectorAssembler(inputCols=_FEATURES, outputCol="features"), regression]
    model_folder = model_folder or scratch.create_temp_path(
        change_log.sparkSession, "model"
    )
    Pipeline(stages=stages).fit(scratch.materialize(weighted)).save(model_folder)
    # Reload the model to drop its training summary. The summary references the session, which
    # cannot be serialized for tasks once it has observed any metric.
    return PipelineModel.load(model_folder)


def score(model: PipelineModel, change_log: DataFrame, cut_off: datetime) -> DataFrame:
    """Return the approval probability for each discipline that is unapproved at `cut_off`."""
    unapproved = _build_labeled_features(change_log, [cut_off], cut_off, timedelta(0))
    probability = vector_to_array("probability")[1].alias("score")
    return model.transform(unapproved).select(
        col("id").alias("wp_id"), "status", probability
    )


def predict_discipline_approval(
    spark: SparkSession,
    source: str,
    cut_off: datetime = CUT_OFF,
    model_folder: str | None = None,
    replays: int = REPLAYS,
) -> DataFrame:
    """Train on the log before `cut_off`, save the model and score the unapproved disciplines.

    `model_folder` must not exist yet. Load it with `PipelineModel.load` to reuse it in `score`.
    """
    change_log = Landing(spark, source).read(DISCIPLINE_LOG)
    model = train(change_log, cut_off, replays=replays, model_folder=model_folder)
    return score(model, change_log, cut_off)


def _build_labeled_features(
    change_log: DataFrame,
    snapshot_dates: list[datetime],
    cut_off: datetime,
    horizon: timedelta,
) -> DataFrame:
    """Build features per unapproved discipline and date; `label` is approval within `horizon`."""
    update_ts = col("update_ts")
    as_of = col("as_of")
    history = change_log.filter(
        isnotnull("id") & (update_ts < _timestamp_literal(cut_off))
    )
    entries = history.select(
        "id", *LOG_ORDER, "status", is_annotated().alias("annotated")
    ).distinct()
    label_windows = [
        struct(_timestamp_literal(start), _timestamp_literal(start + horizon))
        for start in snapshot_dates
    ]
    exploded = entries.select(
        "*", inline(array(*label_windows)).alias("as_of", "deadline")
    )

    before_snapshot = update_ts < as_of
    snapshots = exploded.groupBy("id", "as_of").agg(
        F.max(when(before_snapshot, struct(*LOG_ORDER, "status", "annotated"))).alias(
            "last"
        ),
        count_if(before_snapshot).alias("changes"),
        bool_or(before_snapshot & is_approved()).alias("was_approved"),
        bool_or(~before_snapshot & (update_ts < col("deadline")) & is_approved()).alias(
            "label"
        ),
    )
    unapproved = (
        snapshots.filter(isnotnull("last")).select("*", "last.*").filter(~is_approved())
    )
    idle_weeks = seconds_to_days(seconds_between(update_ts, as_of)) / 7
    features = [
        *[col("status").eqNullSafe(status) for status in _STATUSES],
        col("annotated"),
        col("was_approved"),
        floor(log2(1 + idle_weeks)),
        floor(log2("changes")),
    ]
    feature_cols = [
        value.cast("int").alias(name) for name, value in zip(_FEATURES, features)
    ]
    return unapproved.select("id", "status", *feature_cols, col("label").cast("int"))


def _timestamp_literal(value: datetime) -> Column:
    return lit(value.isoformat()).cast("timestamp_ntz")
