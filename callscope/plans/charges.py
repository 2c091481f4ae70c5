"""Queries over the chargedata topic: the mean daytime charge and the bands around a mean."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType

from callscope.functions.measures import FIXED_BASELINE, TOLERANCE, band_label, charge_rejection, daytime_charge
from callscope.functions.payload import payload_text
from callscope.operators import baseline as B
from callscope.operators.aggregates import band_shares, count_by, mean_of
from callscope.operators.quarantine import QUARANTINED, read_split, split_usable
from callscope.plans.sql_parts import CHARGE, DOUBLE_FORM, MEASURE, TEXT
from callscope.schemas import BAND_COUNTS_SCHEMA, BASELINE_SCHEMA, CHARGE_TOPIC
from callscope.sinks.tables import CatalogTables, TableStore
from callscope.sources.feeds import read_baseline, read_feed
from callscope.workspace import run_folder

# Relative rank error the quantile sketch is sized for: 1 / accuracy of a rank.
QUANTILE_ACCURACY = 10_000


def charges(feed: DataFrame) -> DataFrame:
    """Each chargedata record's position and parsed charge (NULL when unreadable)."""
    return feed.select("src_partition", "src_offset", daytime_charge("value").alias("charge"))


def average_charge(feed: DataFrame) -> DataFrame:
    """One row: the mean of all readable charges; NULL when none, NaN if any is NaN."""
    return mean_of(charges(feed), "charge")


def charge_band_labels(
    feed: DataFrame, baseline: float | Column = FIXED_BASELINE, tolerance: float = TOLERANCE
) -> DataFrame:
    """Each charge labelled 'Above avg', 'in avg' or 'Under avg' around ``baseline``."""
    return charges(feed).withColumn("band", band_label("charge", baseline, tolerance))


def _sorted_band_counts(labelled: DataFrame) -> DataFrame:
    # The labels' byte order: 'Above avg', 'Under avg', 'in avg'; NULL (if kept apart) first.
    return count_by(labelled, "band").orderBy(F.col("band").asc_nulls_first())


def charge_bands(
    feed: DataFrame, baseline: float | Column = FIXED_BASELINE, tolerance: float = TOLERANCE
) -> DataFrame:
    """Records per band around ``baseline``, sorted by label; unreadable charges are 'Under avg'."""
    return _sorted_band_counts(charge_band_labels(feed, baseline, tolerance))


def charge_bands_nulls_apart(
    feed: DataFrame, baseline: float | Column = FIXED_BASELINE, tolerance: float = TOLERANCE
) -> DataFrame:
    """As ``charge_bands``, but unreadable charges form their own NULL band."""
    labelled = charges(feed).withColumn("band", band_label("charge", baseline, tolerance, null_label=None))
    return _sorted_band_counts(labelled)


def charge_bands_computed_mean(feed: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Records per band around the mean of the same charges.

    The mean enters the plan as a scalar subquery: Spark computes it first, then labels every
    record against it, without a join and without collecting rows to the driver.
    """
    mean = average_charge(feed).scalar()
    return charge_bands(feed, mean, tolerance)


def baseline_lookup(baseline: DataFrame) -> DataFrame:
    """The stored mean, after checking it is exactly one non-NULL, non-negative value."""
    return B.validated_baseline(baseline)


def baseline_join(feed: DataFrame, baseline: DataFrame) -> DataFrame:
    """Every charge record with the stored mean attached; unreadable charges are kept.

    No band depends on the mean here, so a negative one is attached as it is.
    """
    return B.with_baseline(charges(feed), B.baseline_value(baseline, allow_negative=True))


def charges_above(feed: DataFrame, baseline: DataFrame) -> DataFrame:
    """Charge records above 120% of the stored mean."""
    value = B.baseline_value(baseline)
    return B.with_baseline(B.above(charges(feed), "charge", value), value)


def charges_below(feed: DataFrame, baseline: DataFrame) -> DataFrame:
    """Charge records below 80% of the stored mean."""
    value = B.baseline_value(baseline)
    return B.with_baseline(B.below(charges(feed), "charge", value), value)


def charges_within(feed: DataFrame, baseline: DataFrame) -> DataFrame:
    """Charge records from 80% to 120% of the stored mean, both edges included."""
    value = B.baseline_value(baseline)
    return B.with_baseline(B.within(charges(feed), "charge", value), value)


def charge_shares(feed: DataFrame, baseline: DataFrame) -> DataFrame:
    """Counts and percentages of charges above, below and within 20% of the stored mean."""
    return band_shares(charges(feed), "charge", B.baseline_value(baseline))


def charge_shares_fixed_mean(feed: DataFrame, baseline: float = FIXED_BASELINE) -> DataFrame:
    """Counts and percentages of charges above, below and within 20% of a fixed mean."""
    return band_shares(charges(feed), "charge", baseline)


def average_then_shares(feed: DataFrame, store: TableStore, table: str = "average") -> DataFrame:
    """Store the mean charge as the baseline table, then split the charges around it.

    The stored table is read back for the second step, exactly as a separate share job would
    read it; the result carries the mean with the counts.
    """
    store.replace(average_charge(feed), table, BASELINE_SCHEMA)
    value = B.baseline_value(store.read(table), allow_negative=True, allow_null=True)
    m = F.lit(value).cast("double")
    shares = band_shares(charges(feed), "charge", m)
    return shares.select(m.alias("avg_value"), *shares.columns)


def charge_quantiles_approx(feed: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Quartiles and median of the readable, non-NaN charges from a mergeable sketch."""
    c = F.col("charge")
    readable = charges(feed).where(c.isNotNull() & ~F.isnan(c))
    q = F.percentile_approx(c, [0.25, 0.5, 0.75], accuracy)
    return readable.agg(q.alias("q")).select(
        F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75")
    )


# Rows of a classified chargedata feed: position, charge, payload and reason.
CLASSIFIED_CHARGES_SCHEMA = StructType(
    [
        StructField("src_partition", IntegerType(), True),
        StructField("src_offset", LongType(), True),
        StructField("charge", DoubleType(), True),
        StructField("payload", StringType(), True),
        StructField("reason", StringType(), True),
    ]
)


def classify_charges(feed: DataFrame) -> DataFrame:
    """Every charge record with its charge, payload and why it is unusable (NULL if usable)."""
    return feed.select(
        "src_partition",
        "src_offset",
        daytime_charge("value").alias("charge"),
        payload_text("value").alias("payload"),
        charge_rejection("value").alias("reason"),
    )


def quarantine_bad_charges_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Split the chargedata feed into usable records and a quarantine; return the quarantine."""
    out = out_dir or run_folder(spark, "quarantine_bad_charges")
    split_usable(classify_charges(read_feed(spark, data_dir, CHARGE_TOPIC)), out)
    columns = ["src_partition", "src_offset", "payload", "reason"]
    return read_split(spark, out, CLASSIFIED_CHARGES_SCHEMA, QUARANTINED, columns)


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(spark, data_dir, CHARGE_TOPIC)


def average_charge_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return average_charge(_feed(spark, data_dir))


def charge_band_labels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return charge_band_labels(_feed(spark, data_dir))


def charge_bands_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return charge_bands(_feed(spark, data_dir))


def charge_bands_nulls_apart_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return charge_bands_nulls_apart(_feed(spark, data_dir))


def charge_bands_computed_mean_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return charge_bands_computed_mean(_feed(spark, data_dir))


def baseline_lookup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return baseline_lookup(read_baseline(spark, data_dir))


def baseline_join_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return baseline_join(_feed(spark, data_dir), read_baseline(spark, data_dir))


def charges_above_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return charges_above(_feed(spark, data_dir), read_baseline(spark, data_dir))


def charges_below_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return charges_below(_feed(spark, data_dir), read_baseline(spark, data_dir))


def charges_within_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return charges_within(_feed(spark, data_dir), read_baseline(spark, data_dir))


def charge_shares_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return charge_shares(_feed(spark, data_dir), read_baseline(spark, data_dir))


def charge_shares_fixed_mean_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return charge_shares_fixed_mean(_feed(spark, data_dir))


def average_then_shares_job(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = run_folder(spark, "average_then_shares")
    store = CatalogTables(spark, f"callscope_{uuid.uuid4().hex[:12]}", folder)
    return average_then_shares(_feed(spark, data_dir), store)


def table_write_roundtrip(
    feed: DataFrame, store: TableStore, table: str = "charge_bands", writes: int = 2
) -> DataFrame:
    """Replace ``table`` with the band counts (``writes`` times) and read it back."""
    bands = charge_bands(feed)
    for _ in range(writes):
        store.replace(bands, table, BAND_COUNTS_SCHEMA)
    return store.read(table).orderBy("band")


def table_write_roundtrip_job(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = run_folder(spark, "table_write_roundtrip")
    store = CatalogTables(spark, f"callscope_{uuid.uuid4().hex[:12]}", folder)
    return table_write_roundtrip(_feed(spark, data_dir), store)


def charge_quantiles_approx_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return charge_quantiles_approx(_feed(spark, data_dir))


_CHARGES = f"SELECT src_partition, src_offset, {CHARGE} AS charge FROM charge_msgs"
_M = "30.515905511811063"
_LABEL = (
    f"CASE WHEN charge > {_M} + {_M} * 0.2 THEN 'Above avg' "
    f"WHEN charge >= {_M} - {_M} * 0.2 AND charge <= {_M} + {_M} * 0.2 THEN 'in avg' "
    f"ELSE 'Under avg' END"
)

AVERAGE_CHARGE_SQL = f"SELECT avg(charge) AS avg_value FROM ({_CHARGES})"

CHARGE_BAND_LABELS_SQL = f"SELECT src_partition, src_offset, charge, {_LABEL} AS band FROM ({_CHARGES})"

CHARGE_BAND_COUNTS_SQL = f"""
SELECT band, CAST(count(*) AS BIGINT) AS customers
FROM ({CHARGE_BAND_LABELS_SQL}) GROUP BY band ORDER BY band
"""

CHARGE_BAND_COUNTS_NULLS_APART_SQL = f"""
SELECT CASE WHEN charge IS NULL THEN NULL ELSE {_LABEL} END AS band, CAST(count(*) AS BIGINT) AS customers
FROM ({_CHARGES}) GROUP BY 1 ORDER BY 1 NULLS FIRST
"""

CHARGE_BAND_COUNTS_COMPUTED_MEAN_SQL = f"""
WITH c AS ({_CHARGES}), m AS (SELECT avg(charge) AS m FROM c)
SELECT CASE WHEN charge > m + m * 0.2 THEN 'Above avg'
            WHEN charge >= m - m * 0.2 AND charge <= m + m * 0.2 THEN 'in avg'
            ELSE 'Under avg' END AS band,
       CAST(count(*) AS BIGINT) AS customers
FROM c, m GROUP BY 1 ORDER BY 1
"""

BASELINE_VALUE_SQL = "SELECT avg_value FROM charge_baseline"

CHARGES_WITH_BASELINE_SQL = f"SELECT c.*, b.avg_value FROM ({_CHARGES}) c, charge_baseline b"

CHARGES_ABOVE_SQL = f"{CHARGES_WITH_BASELINE_SQL} WHERE c.charge > b.avg_value * 1.2"

CHARGES_BELOW_SQL = f"{CHARGES_WITH_BASELINE_SQL} WHERE c.charge < b.avg_value * 0.8"

CHARGES_WITHIN_SQL = (
    f"{CHARGES_WITH_BASELINE_SQL} WHERE c.charge >= b.avg_value * 0.8 AND c.charge <= b.avg_value * 1.2"
)


def _shares_sql(mean_sql: str) -> str:
    return f"""
WITH c AS ({_CHARGES}), m AS ({mean_sql}),
n AS (SELECT CAST(count(*) FILTER (WHERE charge > m * 1.2) AS BIGINT) AS above_count,
             CAST(count(*) FILTER (WHERE charge < m * 0.8) AS BIGINT) AS below_count,
             CAST(count(*) FILTER (WHERE charge >= m * 0.8 AND charge <= m * 1.2) AS BIGINT) AS within_count
      FROM c, m)
SELECT *,
       100.0 * above_count / nullif(above_count + below_count + within_count, 0) AS above_pct,
       100.0 * below_count / nullif(above_count + below_count + within_count, 0) AS below_pct,
       100.0 * within_count / nullif(above_count + below_count + within_count, 0) AS within_pct
FROM n
"""


CHARGE_SHARES_SQL = _shares_sql("SELECT avg_value AS m FROM charge_baseline")

CHARGE_SHARES_FIXED_MEAN_SQL = _shares_sql(f"SELECT {_M} AS m")

AVERAGE_THEN_SHARES_SQL = f"""
WITH s AS ({_shares_sql("SELECT avg(charge) AS m FROM c")}),
a AS (SELECT avg(charge) AS avg_value FROM ({_CHARGES}))
SELECT a.avg_value, s.* FROM a, s
"""

QUARANTINED_CHARGES_SQL = f"""
WITH c AS (SELECT src_partition, src_offset, value, {TEXT} AS payload, {MEASURE} AS t FROM charge_msgs)
SELECT src_partition, src_offset, payload,
       CASE WHEN value IS NULL THEN 'null_payload'
            WHEN t = '' THEN 'empty'
            WHEN t = 'Total day charge' THEN 'header'
            ELSE 'malformed' END AS reason
FROM c
WHERE value IS NULL OR NOT (regexp_full_match(t, '{DOUBLE_FORM}')
                            OR lower(t) IN ('nan', '+nan', '-nan', 'inf', '+inf', 'infinity',
                                            '+infinity', '-inf', '-infinity'))
"""
