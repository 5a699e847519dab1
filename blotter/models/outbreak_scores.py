"""Score outbreak candidates within one square block of map cells. Runs on Spark executors."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa

# Side length of a square, in cells. With its one-cell halo, a square has at most 100 rows per day.
SQUARE_CELLS = 8
CANDIDATE_SCHEMA = (
    "cell_y bigint, cell_x bigint, radius_cells bigint, day bigint, span bigint, "
    "crime_count bigint, expected_count double, score double"
)


@dataclass(frozen=True)
class OutbreakScorer:
    """Scores candidates against a global baseline: the sorted ``days`` with incidents and their ``daily_shares`` of the total."""

    days: np.ndarray
    daily_shares: np.ndarray
    spans: Sequence[int]
    least_score: float

    def candidates(
        self, square_key: tuple[pa.Scalar, ...], counts: pa.Table
    ) -> pa.Table:
        """Return the candidates centred in the square that score at least ``least_score``."""
        origin_y, origin_x = (index.as_py() * SQUARE_CELLS for index in square_key)
        y, x, day, incidents = (
            counts[name].to_numpy() for name in ("cell_y", "cell_x", "day", "incidents")
        )
        occupied_cells = _get_cell_indices(y - origin_y, x - origin_x)
        candidate_tables = []
        for radius in (0, 1):
            offsets = np.array(list(product(range(-radius, radius + 1), repeat=2)))
            centres = _get_cell_indices(
                y - origin_y + offsets[:, :1], x - origin_x + offsets[:, 1:]
            )
            offset_index, row_index = np.nonzero(
                (centres >= 0) & np.isin(centres, occupied_cells)
            )
            for centre, metrics in self._high_runs(
                centres[offset_index, row_index], day[row_index], incidents[row_index]
            ):
                cell_columns = {
                    "cell_y": origin_y + centre // SQUARE_CELLS,
                    "cell_x": origin_x + centre % SQUARE_CELLS,
                }
                candidate_tables.append(
                    pa.table(
                        {
                            **cell_columns,
                            "radius_cells": np.full(len(centre), radius),
                            **metrics,
                        }
                    )
                )
        return pa.concat_tables(candidate_tables)

    def _high_runs(
        self, cell: np.ndarray, day: np.ndarray, incidents: np.ndarray
    ) -> Iterator[tuple[np.ndarray, dict[str, np.ndarray]]]:
        """For each span, yield the cells and metrics of high-scoring windows that end on a day with an incident."""
        # Encode (cell, day) as a single key, with a stride large enough that no window crosses into another cell.
        stride = self.days[-1] - self.days[0] + max(self.spans)
        keys, key_index = np.unique(
            cell * stride + (day - self.days[0]), return_inverse=True
        )
        counts = np.bincount(key_index, incidents).astype(np.int64)
        cell = keys // stride
        day = keys % stride + self.days[0]
        cell_totals = np.bincount(cell, counts)[cell]
        day_index = np.searchsorted(self.days, day)
        for span in self.spans:
            observed = _compute_rolling_sums(keys, counts, span)
            expected = (
                cell_totals
                * _compute_rolling_sums(self.days, self.daily_shares, span)[day_index]
            )
            score = observed * np.log(observed / expected) - (observed - expected)
            is_candidate = (observed > np.maximum(expected, 1)) & (
                score >= self.least_score
            )
            spans = np.full(len(day), span)
            metrics = {
                "day": day,
                "span": spans,
                "crime_count": observed,
                "expected_count": expected,
                "score": score,
            }
            yield cell[is_candidate], {
                name: values[is_candidate] for name, values in metrics.items()
            }


def _get_cell_indices(y: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Return each cell's row-major index within the square, or -1 if it is out of bounds."""
    in_bounds = (np.minimum(y, x) >= 0) & (np.maximum(y, x) < SQUARE_CELLS)
    return np.where(in_bounds, y * SQUARE_CELLS + x, -1).astype(np.int64)


def _compute_rolling_sums(
    positions: np.ndarray, values: np.ndarray, span: int
) -> np.ndarray:
    """Sum ``values`` over the trailing window (position - span, position]. ``positions`` must be sorted ascending."""
    cumulative = np.concatenate([[0], values.cumsum()])
    return cumulative[1:] - cumulative[np.searchsorted(positions, positions - span + 1)]
