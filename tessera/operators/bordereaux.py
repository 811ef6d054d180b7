"""Loss triangles that cedents type into spreadsheets, brought into the form of submitted cells.

All fields arrive as text.  A line is taken whole or not at all: one amount that can't be read would leave a cell that
looks complete but isn't.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.columns import month_end_shift, quarter_end
from tessera.operators.triangles import SLICE, cell_key, latest_per_key
from tessera.sources.schemas import MEASURES

#: The amount behind each measure of a cell.
AMOUNTS = dict(zip(MEASURES, ["premium", "paid", "incurred", "claims_reported", "claims_open"]))

_NUMBER = r"[0-9]+(\.[0-9]+)?"


def _plain(field: str) -> Column:
    return F.upper(F.regexp_replace(field, r"^\s+|\s+$", ""))


def _amount(text: Column) -> Column:
    """The number in a text such as ``1,234.50`` or ``(300)``; null if there is none."""
    digits = F.replace(text, F.lit(","))
    inner = F.regexp_extract(digits, rf"^\(({_NUMBER})\)$", 1)
    return F.when(digits.rlike(f"^{_NUMBER}$"), digits.try_cast("double")).when(inner != "", -inner.try_cast("double"))


def read_lines(lines: DataFrame) -> DataFrame:
    """Read every line of a bordereau: the columns of a triangle cell, and ``reason``.

    ``reason`` names the fields that can't be read; it is null where all can.  Outer spaces and letter case don't matter,
    except in ``cedent``.  Quarters look like ``2024Q3`` or ``Q3 2024``.  Absent amounts (null, empty or ``-``) are null.
    """
    quarter, months, basis = _plain("quarter"), _plain("months"), _plain("basis")
    year = F.regexp_extract(quarter, r"^(?:((?:19|20)[0-9]{2})Q[1-4]|Q[1-4] ((?:19|20)[0-9]{2}))$", 0)
    year = F.regexp_extract(year, "[0-9]{4}", 0)
    start = F.when(year != "", F.make_date(year.try_cast("int"), F.regexp_extract(quarter, "Q([1-4])", 1).try_cast("int") * 3 - 2, F.lit(1)))
    texts = {measure: _plain(field) for measure, field in AMOUNTS.items()}
    absent = {measure: text.isNull() | text.isin("", "-") for measure, text in texts.items()}
    unread = {
        "quarter": start.isNull(),
        "months": ~F.coalesce(months.rlike("^[0-9]{1,3}$"), F.lit(False)),
        "basis": ~F.coalesce(basis.isin("ACCIDENT", "UNDERWRITING", "REPORT"), F.lit(False)),
        **{AMOUNTS[m]: ~absent[m] & _amount(text).isNull() for m, text in texts.items()},
    }
    reason = F.concat_ws(", ", *[F.when(wrong, F.lit(field)) for field, wrong in unread.items()])
    read = lines.withColumn("period_start", start).withColumn("period_end", quarter_end("period_start"))
    return read.withColumns({
        "reason": F.when(reason != "", F.concat(F.lit("unreadable: "), reason)),
        "risk_basis": F.initcap(F.lower(basis)),
        "evaluation_date": month_end_shift("period_end", F.when(~unread["months"], months.try_cast("int"))),
        **{measure: F.when(~absent[measure], _amount(text)) for measure, text in texts.items()},
    })


def conformed_cells(read: DataFrame) -> DataFrame:
    """The cells of the lines that were read whole; of repeated cells the one received last, then the larger line_id."""
    return latest_per_key(read.where("reason is null"), cell_key(), ["received_ts", "line_id"], [*MEASURES, "received_ts"])


def combine_feeds(feeds: list[DataFrame]) -> DataFrame:
    """Merge the cells of several feeds (``received_ts`` and, if a feed has it, ``doc_id``) into one table.

    The cell received last counts; of equal ones that of the earlier feed, then that with the larger doc_id.  Cells
    evaluated before the end of their period are left out.
    """
    def part(place: int, cells: DataFrame) -> DataFrame:
        doc_id = F.col("doc_id") if "doc_id" in cells.columns else F.lit(None)
        return cells.where("evaluation_date >= period_end").select(
            *cell_key(), *MEASURES, "received_ts", F.lit(-place).alias("_order"), doc_id.cast("long").alias("_doc"))

    rows = reduce(DataFrame.unionByName, [part(k, cells) for k, cells in enumerate(feeds)])
    return latest_per_key(rows, cell_key(), ["received_ts", "_order", "_doc"], [*MEASURES, "received_ts"])


def portfolio(cells: DataFrame) -> DataFrame:
    """Premium, losses and loss ratios of all cedents together per period, from each cedent's latest evaluation."""
    edge = latest_per_key(cells, [*SLICE, "period_start", "period_end"], ["evaluation_date"], ["evaluation_date", *MEASURES])
    sums = edge.groupBy("risk_basis", "period_start", "period_end").agg(
        F.count("*").alias("cedents"), F.min("evaluation_date").alias("oldest_evaluation"), F.max("evaluation_date").alias("newest_evaluation"),
        *[F.sum(m).alias(m) for m in ("earned_premium", "paid_loss", "reported_loss")])
    premium = F.nullif("earned_premium", F.lit(0.0))
    return sums.withColumns({"paid_lr": 100 * F.col("paid_loss") / premium, "reported_lr": 100 * F.col("reported_loss") / premium})
