"""Exact counts of the points within a radius, without a pairwise distance join.

Targets with the same coordinates are aggregated into one weighted point (a *spot*), which is
replicated to every tile its radius overlaps. When a tile is split, a sub-tile needs exact
coordinates only for spots whose radius boundary crosses its bounding box. All others contribute
equally to each of its probes and are aggregated into a few representative points, so a market with
a third of all shops adds only one row to each neighbouring sub-tile.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopspan.execution import (
    materialize,
    materialize_with_metrics,
    register_pickle_by_value,
)
from shopspan.operators import blocks
from shopspan.operators.block_search import (
    group_by_kind,
    coordinates,
    distinct_positions,
    sum_within_radius,
)
from shopspan.operators.blocks import TILE_COLUMN, SearchResult, SearchSpec
from shopspan.operators.lookup import Lookup, cross_join_distinct_values
from shopspan.sources.buckets import Bucketed, hash_bucket
from shopspan.sources.publishing import publish

register_pickle_by_value(__name__)

_POINTS_PER_BLOCK = 500_000
# With tiles this many radii wide, a spot is replicated to 1.6 tiles on average.
_RADII_PER_TILE = 8
_MIN_TILE_SIZE_M = 4_000.0

# Minimum and maximum squared distance from a spot to a sub-tile's bounding box.
_MIN_BOX_DIST_SQ_SQL = " + ".join(
    f"pow(greatest(_min_{axis} - {axis}, {axis} - _max_{axis}, 0D), 2)" for axis in "xy"
)
_MAX_BOX_DIST_SQ_SQL = " + ".join(
    f"pow(greatest({axis} - _min_{axis}, _max_{axis} - {axis}), 2)" for axis in "xy"
)


@dataclass(frozen=True)
class RadiusCountSpec:
    """A radius aggregation: count the targets within ``metres``, or sum their ``weight``."""

    metres: float
    weight: str | None = None


class _BlockCounter:
    """Compute the configured radius counts within a single block."""

    def __init__(
        self,
        counts: Mapping[str, RadiusCountSpec],
        kind: str | None,
        day: str | None = None,
    ):
        self._counts = dict(counts)
        self._kind = kind
        self._day = day
        self.labels = [name for name in (kind, day) if name]
        self.radii = sorted({float(spec.metres) for spec in counts.values()})
        self.sums = {
            spec.weight: f"_sum_{spec.weight or ''}" for spec in counts.values()
        }
        self.fields = ", ".join(f"`{name}` bigint" for name in counts)

    def _answer(self, probes: np.ndarray, spots: np.ndarray) -> SearchResult:
        sums_by_radius = {
            metres: dict(
                zip(
                    self.sums, sum_within_radius(probes, spots, metres).astype(np.int64)
                )
            )
            for metres in self.radii
        }
        return {
            name: sums_by_radius[spec.metres][spec.weight]
            for name, spec in self._counts.items()
        }

    def answer_own_kind(
        self, probes: pa.Table, spots: pa.Table
    ) -> Iterator[SearchResult]:
        def encode_kinds(points: pa.Table) -> np.ndarray | None:
            if self._kind is None:
                return None
            codes = pc.index_in(points[self._kind], spots[self._kind].unique())
            return codes.fill_null(-1).to_numpy()

        if self._day:
            spots = spots.sort_by(self._day)
        yield self._answer(
            coordinates(probes, encode_kinds(probes), self._day),
            coordinates(spots, encode_kinds(spots), self._day, *self.sums.values()),
        )

    def answer_per_kind(
        self, probes: pa.Table, spots: pa.Table
    ) -> Iterator[SearchResult]:
        positions, inverse_indices = distinct_positions(probes)
        probe_coords = coordinates(positions, None, None)
        for name, group in group_by_kind(spots, self._kind):
            result = self._answer(
                probe_coords, coordinates(group, None, None, *self.sums.values())
            )
            counts = {
                column: values[inverse_indices] for column, values in result.items()
            }
            yield {self._kind: pa.repeat(name, len(probes)), **counts}


class RadiusCounter:
    """Pre-aggregate targets by ``x`` and ``y`` once, then count them around any set of probes.

    Probes are the query points: distinct rows with valid ``x`` and ``y``. One column is added per
    entry in ``counts``. Radii are inclusive, and the count is 0 if no target is in range.
    """

    def __init__(
        self,
        targets: DataFrame,
        counts: Mapping[str, RadiusCountSpec],
        kind: str | None = None,
        day: str | None = None,
        spots_per_block: int = _POINTS_PER_BLOCK,
    ):
        """``kind`` and ``day`` (integer) name columns; targets with a null in either are dropped."""
        self.columns = list(counts)
        self._kind = kind
        self._tally = _BlockCounter(counts, kind, day)
        self._spots_per_block = spots_per_block
        self._reach = max(self._tally.radii)
        self._tile_m = max(_RADII_PER_TILE * self._reach, _MIN_TILE_SIZE_M)

        group_cols = [*self._tally.labels, "x", "y"]
        sum_exprs = (
            F.sum(weight or F.lit(1)).alias(name)
            for weight, name in self._tally.sums.items()
        )
        self._spots = Lookup(
            targets.dropna(subset=group_cols).groupBy(*group_cols).agg(*sum_exprs)
        )
        self._by_tile: Bucketed | None = None

    def store_by_tile(self, path: str) -> None:
        """Write spots bucketed by tile, so repeated small ``count`` calls can prune buckets.

        Does nothing if the spots table is small enough to broadcast.
        """

        def write_buckets(directory: str) -> None:
            spots = self._tiled_spots()
            self._by_tile = Bucketed.write(
                spots, directory, [TILE_COLUMN], self._spots.row_count
            )

        if not blocks.can_broadcast(self._spots, self._spots_per_block):
            publish(self._spots.table.sparkSession, path, write_buckets)

    def kind_count(self) -> int:
        return self._spots.table.select(self._kind).distinct().count()

    def count(self, probes: DataFrame) -> DataFrame:
        """Count targets around each probe, matching its ``kind`` and up to its ``day`` if set."""
        search = SearchSpec(self._tally.answer_own_kind, self._tally.fields)
        if blocks.can_broadcast(self._spots, self._spots_per_block):
            return blocks.search_broadcast(probes, self._spots, search)
        probes = self._tiled(probes)
        spots = self._tiled_spots()
        if self._by_tile:
            bucket_ids = F.collect_set(
                hash_bucket([TILE_COLUMN], self._by_tile.buckets)
            )
            probes, metrics = materialize_with_metrics(probes, touched=bucket_ids)
            paths = self._by_tile.paths(metrics["touched"])
            spots = probes.sparkSession.read.schema(spots.schema).parquet(*paths)
        return self._search_tiles(
            probes, spots, search, by=[self._kind] if self._kind else []
        )

    def count_per_kind(self, probes: DataFrame) -> DataFrame:
        """Return one row of counts per probe and target ``kind``.

        Rows fan out only after any shuffle, so all rows for a probe are in the same partition.
        """
        kinds = self._spots.table.select(self._kind)
        search = SearchSpec(
            self._tally.answer_per_kind, f"{kinds.schema.toDDL()},{self._tally.fields}"
        )
        if blocks.can_broadcast(self._spots, self._spots_per_block):
            return blocks.search_broadcast(probes, self._spots, search)
        probes = self._tiled(probes)
        # Placeholders have null coordinates and never match, but make every tile emit every kind.
        placeholders = cross_join_distinct_values(
            materialize(probes.select(TILE_COLUMN).distinct()), kinds
        )
        spots = placeholders.unionByName(self._tiled_spots(), allowMissingColumns=True)
        return self._search_tiles(probes, spots, search, by=[])

    def _search_tiles(
        self, probes: DataFrame, spots: DataFrame, search: SearchSpec, by: list[str]
    ) -> DataFrame:
        limit = self._spots_per_block
        return blocks.search_tiles(probes, spots, search, self._merge_alike, limit, by)

    def _grid_line(self, axis: str, offset: float = 0.0) -> str:
        return f"floor(({axis} + {offset}D) / {self._tile_m}D)"

    def _tiled(self, probes: DataFrame) -> DataFrame:
        tile_indices = (F.expr(self._grid_line(axis)) for axis in "xy")
        return probes.withColumn(TILE_COLUMN, F.concat_ws("/", *tile_indices))

    def _tiled_spots(self) -> DataFrame:
        """Replicate each spot to every tile within the largest radius."""
        spots = self._spots.table
        index_cols = {"x": "_column", "y": "_row"}
        for axis, index_col in index_cols.items():
            first = self._grid_line(axis, -self._reach)
            last = self._grid_line(axis, self._reach)
            spots = spots.selectExpr(
                "*", f"explode_outer(sequence({first}, {last})) AS {index_col}"
            )
        return spots.withColumn(
            TILE_COLUMN, F.concat_ws("/", *index_cols.values())
        ).drop(*index_cols.values())

    def _merge_alike(self, candidates: DataFrame) -> DataFrame:
        """Aggregate spots in the same radius band for a whole box into one arbitrary representative."""
        min_band, max_band = (
            F.expr(
                " + ".join(
                    f"int({dist_sq_sql} > {metres**2}D)" for metres in self._tally.radii
                )
            )
            for dist_sq_sql in (_MIN_BOX_DIST_SQ_SQL, _MAX_BOX_DIST_SQ_SQL)
        )
        boundary_coords = (F.when(min_band != max_band, F.col(axis)) for axis in "xy")
        return candidates.groupBy(
            TILE_COLUMN, *self._tally.labels, min_band, *boundary_coords
        ).agg(
            *(F.first(axis, ignorenulls=True).alias(axis) for axis in "xy"),
            *(F.sum(name).alias(name) for name in self._tally.sums.values()),
        )
