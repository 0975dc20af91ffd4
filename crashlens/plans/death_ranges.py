"""How far chance alone could move the death ratio of a vehicle make."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.sources.tables import crash_tables
from crashlens.storage import stored

STRATUM = ["VEH_BODY_STYL_ID", "VEH_MOD_YEAR"]
CELL = [*STRATUM, "VEH_MAKE_ID"]
#: Cells written at a time; each holds two numbers per resample.
CELLS_PER_BATCH = 128


def crash_kinds(units: DataFrame) -> DataFrame:
    """Crashes with the same rows, counted: one row per kind of crash and cell (make and stratum).

    A row without CRASH_ID is a crash of its own.  Columns: seed (a hash of the kind),
    crashes, and the cell with the units and deaths that each such crash has in it.
    """
    alone = F.col("CRASH_ID").isNull()
    rows = units.where("DEATH_CNT >= 0").groupBy("CRASH_ID", *CELL, F.when(alone, F.col("DEATH_CNT")).alias("own"))
    cells = rows.agg(F.count(F.lit(1)).alias("units"), F.sum("DEATH_CNT").alias("deaths"))
    inside = F.struct(*CELL, F.when(alone, 1).otherwise(F.col("units")).alias("units"), F.coalesce("own", "deaths").alias("deaths"))
    crashes = cells.groupBy("CRASH_ID", F.when(alone, F.struct(*CELL, "own")).alias("single")).agg(
        F.array_sort(F.collect_list(inside)).alias("rows"), F.max(F.when(alone, F.col("units")).otherwise(1)).alias("crashes")
    )
    kinds = crashes.groupBy("rows").agg(F.sum("crashes").alias("crashes"))
    return kinds.select(F.xxhash64("rows").alias("seed"), "crashes", F.inline("rows"))


def _lists(rows: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, rows)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(rows)))


def _table(column: pa.Array) -> np.ndarray:
    """A column of equally long lists as a matrix."""
    return column.flatten().to_numpy().reshape(len(column), -1)


def resampled_cells(kinds: DataFrame, resamples: int) -> DataFrame:
    """Units and deaths of each cell in the sample itself (first entry) and in every resample.

    Each crash is drawn a Poisson(1) number of times, so ``n`` crashes of a kind are drawn
    Poisson(n) times together.  The kind's hash seeds the draw: all cells of a crash see the
    same one, in whichever task they are.  Rows are dealt by ranges of cells, so a large cell spreads over
    tasks and each task returns one row per cell.
    """
    schema = kinds.select(*CELL).schema

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        cells, units, deaths = [], [], []
        for cell, found in groupby(rows, lambda row: row[:3]):
            sums = np.zeros((2, resamples + 1))
            for *_, seed, crashes, n, dead in found:
                times = np.random.Generator(np.random.PCG64(seed % 2**64)).poisson(crashes, resamples + 1)
                times[0] = crashes
                sums[0] += n * times
                if dead:
                    sums[1] += dead * times
            cells.append(cell)
            units.append(sums[0])
            deaths.append(sums[1])
            if len(cells) == CELLS_PER_BATCH:
                yield batch_of(cells, units, deaths)
                cells, units, deaths = [], [], []
        if cells:
            yield batch_of(cells, units, deaths)

    def batch_of(cells: list[tuple], units: list[np.ndarray], deaths: list[np.ndarray]) -> pa.RecordBatch:
        body, year, make = zip(*cells)
        columns = [pa.array(body, pa.string()), pa.array(year, pa.int32()), pa.array(make, pa.string()), _lists(units), _lists(deaths)]
        return pa.RecordBatch.from_arrays(columns, [*schema.names, "units", "deaths"])

    parts = int(kinds.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = kinds.repartitionByRange(parts, *CELL, "seed").sortWithinPartitions(*CELL)
    result = "VEH_BODY_STYL_ID string, VEH_MOD_YEAR int, VEH_MAKE_ID string, units array<double>, deaths array<double>"
    return dealt.select(*CELL, "seed", "crashes", "units", "deaths").mapInArrow(draw, result)


def _rate(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deaths per unit of one stratum in every resample; 0 where it has no unit."""
    units = deaths = 0.0
    for batch in batches:
        units, deaths = units + _table(batch["units"]).sum(axis=0), deaths + _table(batch["deaths"]).sum(axis=0)
    rate = np.divide(deaths, units, out=np.zeros_like(deaths), where=units > 0)
    yield pa.RecordBatch.from_arrays([*(pa.array([k.as_py()], k.type) for k in key), _lists([rate])], ["of_body", "of_year", "rate"])


def _range(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ratio of one make, and the range that holds it in 95% of the resamples in which it has one."""
    deaths = expected = 0.0
    for batch in batches:
        deaths = deaths + _table(batch["deaths"]).sum(axis=0)
        expected = expected + (_table(batch["units"]) * _table(batch["rate"])).sum(axis=0)
    ratio = np.divide(deaths, expected, out=np.full_like(deaths, np.nan), where=expected > 0)
    drawn = ratio[1:][~np.isnan(ratio[1:])]
    low, high = np.quantile(drawn, [0.025, 0.975]).tolist() if len(drawn) else (None, None)
    own = None if np.isnan(ratio[0]) else float(ratio[0])
    values = [pa.array([int(deaths[0])]), *(pa.array([v], pa.float64()) for v in (own, low, high))]
    yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()], pa.string()), *values], ["VEH_MAKE_ID", "deaths", "ratio", "low", "high"])


def make_death_ratio_range(units: DataFrame, resamples: int = 2000) -> DataFrame:
    """Each make's death ratio (see ``make_death_ratio``) with its 95% range over resampled crashes.

    A crash is drawn with all its rows, and the rates of the strata are worked out anew in
    each resample.  Crashes alike are drawn together, and only sums per make and stratum
    are shuffled after that.  The same table always gives the same range.
    Columns: VEH_MAKE_ID, deaths, ratio, low, high (NULL where nothing is expected).
    """
    cells = stored(resampled_cells(crash_kinds(units), resamples), "resampled-cells")
    rates = cells.groupBy(*STRATUM).applyInArrow(_rate, "of_body string, of_year int, rate array<double>")
    same = F.col("VEH_BODY_STYL_ID").eqNullSafe(F.col("of_body")) & F.col("VEH_MOD_YEAR").eqNullSafe(F.col("of_year"))
    rated = cells.join(rates, same).select("VEH_MAKE_ID", "units", "deaths", "rate")
    return rated.groupBy("VEH_MAKE_ID").applyInArrow(_range, "VEH_MAKE_ID string, deaths long, ratio double, low double, high double")


def make_death_ratio_range_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return make_death_ratio_range(crash_tables(spark, data_dir).units)
