"""Report history: typed KPI trends, one row per report day and how far tips repeat."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shearline.functions import money
from shearline.operators.report import PERIOD_KEYS, PERIODS_KEY, TICKET_KEY

_PERIOD_COLUMNS = (("yesterday", PERIOD_KEYS[0]), ("week", PERIOD_KEYS[1]), ("month", PERIOD_KEYS[2]))


def _money_at(document: F.Column, path: str) -> F.Column:
    return money(F.try_variant_get(document, path, "string"))


def insight_history_metrics(history: DataFrame) -> DataFrame:
    """The KPI document of each report run as typed columns (all NULL when unreadable).

    Documents are parsed as semi-structured values, so escaped and raw non-ASCII keys
    read alike; text that is not one complete JSON object yields NULL figures.
    """
    document = F.try_parse_json(F.col("metricas_json"))
    doc = F.when(F.schema_of_variant(document).startswith("OBJECT"), document)
    figures = [_money_at(doc, f"$.{TICKET_KEY}").alias("avg_ticket")]
    for prefix, key in _PERIOD_COLUMNS:
        base = f"$.{PERIODS_KEY}['{key}']"
        figures.append(_money_at(doc, f"{base}.valor").alias(f"{prefix}_revenue"))
        figures.append(F.try_variant_get(doc, f"{base}.qtd", "bigint").alias(f"{prefix}_sales"))
    return history.select(
        F.col("data_referencia").alias("reference_date"),
        F.col("criado_em").cast("timestamp_ntz").alias("created_at"),
        *figures,
    )


def history_latest_per_day(history: DataFrame) -> DataFrame:
    """One history row per reference day: its latest run, with the number of runs.

    Two aggregates instead of a per-day sort: the latest insert time per day, then the
    smallest insight and document among the runs at that time.  Both combine map-side,
    so a day with very many reruns is never sorted in one task.
    """
    latest = history.groupBy("data_referencia").agg(
        F.max("criado_em").alias("criado_em"), F.count(F.lit(1)).alias("runs")
    )
    candidates = history.join(latest, ["data_referencia", "criado_em"])
    best = F.min(
        F.struct(
            F.col("insight_gerado").isNull().alias("no_insight"),
            F.col("insight_gerado"),
            F.col("metricas_json").isNull().alias("no_json"),
            F.col("metricas_json"),
        )
    )
    chosen = candidates.groupBy("data_referencia", "criado_em", "runs").agg(best.alias("best"))
    return chosen.select(
        F.col("data_referencia").alias("reference_date"),
        F.col("best.insight_gerado").alias("insight"),
        F.col("best.metricas_json").alias("metrics_json"),
        F.col("criado_em").cast("timestamp_ntz").alias("created_at"),
        "runs",
    )


# Tips handed to whoever writes the next one, as texts not to repeat.
REMEMBERED = 3
_WORD = r"[\p{L}\p{Nd}]+"


def _newest_before(rows: DataFrame, groups: WindowSpec, k: int, prefix: str) -> DataFrame:
    """Add ``<prefix>0``.. ``<prefix>k-1``: the ``k`` least ``entry`` values with a smaller ``at``.

    The least value is a running minimum.  Whatever loses against it, the row's own value or
    the one it replaces, competes for the second place in the same way, and so on.
    """
    order = groups.orderBy("at", "entry")
    so_far = order.rowsBetween(Window.unboundedPreceding, -1)
    earlier = groups.orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    rival = "entry"
    for place in range(k):
        best = F.min(rival).over(so_far)
        loser = F.when(F.col(rival).isNotNull() & best.isNotNull(), F.greatest(F.col(rival), best))
        rows = rows.withColumns({f"{prefix}{place}": F.min(rival).over(earlier), f"_loser{place}": loser})
        rival = f"_loser{place}"
    return rows.drop(*[f"_loser{place}" for place in range(k)])


def _similarity(a: F.Column, b: F.Column) -> F.Column:
    """Words in both texts over words in either; 0 when neither has a word."""
    return F.coalesce(F.try_divide(F.size(F.array_intersect(a, b)), F.size(F.array_union(a, b))), F.lit(0.0))


def _words(text: F.Column) -> F.Column:
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(_WORD), F.lit(0)))


def repeated_insights(history: DataFrame, k: int = REMEMBERED) -> DataFrame:
    """How far each run's tip repeats the tips that the run was told not to repeat.

    A run remembers the ``k`` newest rows among those logged before it, in the order of
    ``recent_insights``.  ``similarity`` is the greatest share of common words with one of
    their tips, and NULL when the run has no tip or remembers none.

    Rows are compared within the day they were logged.  What earlier days contribute is
    worked out from at most ``k`` rows a day, so the full log is never sorted in one task.
    """
    created = F.col("criado_em").cast("timestamp_ntz")
    at = F.unix_micros(F.col("created_at").cast("timestamp"))
    # Ascending: the newest reference day, then the newest run, then the tip; NULL comes last.
    newest_first = F.struct(
        F.col("reference_date").isNull().alias("no_date"),
        (-F.unix_date("reference_date")).alias("date"),
        (-F.col("at")).alias("run"),
        F.col("insight").isNull().alias("no_insight"),
        F.col("insight"),
    )
    rows = history.select(F.col("data_referencia").alias("reference_date"), created.alias("created_at"), F.col("insight_gerado").alias("insight"))
    rows = rows.withColumn("at", at).withColumn("day", F.unix_date(F.to_date("created_at")))
    rows = rows.withColumn("entry", F.when(F.col("at").isNotNull(), newest_first))

    place = F.row_number().over(Window.partitionBy("day").orderBy("entry"))
    newest = rows.filter("day IS NOT NULL").withColumn("place", place).filter(F.col("place") <= k)
    days = _newest_before(newest.select(F.col("day").alias("at"), "entry"), Window.partitionBy(), k, "_earlier")
    days = days.drop("entry").withColumnRenamed("at", "day").dropDuplicates(["day"])
    remembering = _newest_before(rows, Window.partitionBy("day"), k, "_same_day").join(days, "day", "left")

    candidates = F.array_compact(F.array(*[F.col(f"{part}{i}") for part in ("_same_day", "_earlier") for i in range(k)]))
    tips = F.filter(F.slice(F.array_sort(candidates), 1, k), lambda entry: entry["insight"].isNotNull())
    own = _words(F.col("insight"))
    similarity = F.array_max(F.transform(tips, lambda entry: _similarity(own, _words(entry["insight"]))))
    return remembering.select(
        "reference_date", "created_at", "insight", F.when(F.col("insight").isNotNull(), similarity).alias("similarity")
    )
