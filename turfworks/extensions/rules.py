"""Example user-defined rules, written as vectorised Python that uses no Spark APIs."""

from collections.abc import Iterable
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from turfworks.forecast.games import SCORE_COLUMN
from turfworks.operators.custom import iter_records

HIGHLIGHTS_SCHEMA = (
    "game_count BIGINT, best_points DOUBLE, best_seq BIGINT, longest_rise BIGINT"
)
SEGMENT_SCHEMA = (
    f"{HIGHLIGHTS_SCHEMA}, "
    "first_points DOUBLE, last_points DOUBLE, opening_rise BIGINT, closing_rise BIGINT"
)


def pad_punctuation(titles: pa.Array) -> pa.Array:
    """Add a space on both sides of every comma and parenthesis."""
    return pc.replace_substring_regex(titles, "[,()]", r" \0 ")


def list_artists(titles: pa.RecordBatch) -> list[pa.Array]:
    """Explode each comma-separated artist list into trimmed, non-empty names, numbered from 1 per title."""
    artist_lists = pc.split_pattern(titles["artists"], ",")
    names = pc.utf8_trim(artist_lists.flatten(), " ")
    is_non_empty = pc.not_equal(names, "")
    row_indices = pc.list_parent_indices(artist_lists).filter(is_non_empty).to_numpy()
    positions = (
        np.arange(len(row_indices)) - np.searchsorted(row_indices, row_indices) + 1
    )
    return [
        titles["title_id"].take(row_indices),
        pa.array(positions, pa.int32()),
        names.filter(is_non_empty),
    ]


class Stretch(NamedTuple):
    """Partial aggregate of consecutive games: highlights plus the boundary state needed to merge adjacent segments."""

    game_count: int
    best_points: float
    best_seq: int
    longest_rise: int
    first_points: float
    last_points: float
    opening_rise: int
    closing_rise: int

    @classmethod
    def of_games(cls, batches: Iterable[pa.RecordBatch]) -> "Stretch":
        """Aggregate ordered batches of games into one segment."""
        return reduce(cls.then, map(cls._of_batch, batches))

    @classmethod
    def of_stretches(cls, batches: Iterable[pa.RecordBatch]) -> "Stretch":
        """Merge ordered batches of segments into one segment."""
        return reduce(
            cls.then,
            (
                cls(*(row[name] for name in cls._fields))
                for row in iter_records(batches)
            ),
        )

    @classmethod
    def _of_batch(cls, batch: pa.RecordBatch) -> "Stretch":
        scores = batch[SCORE_COLUMN].to_numpy()
        run_lengths = np.diff(
            [0, *np.flatnonzero(scores[1:] <= scores[:-1]) + 1, len(scores)]
        ).tolist()
        best_idx = scores.argmax()
        best_points, first, last = scores[[best_idx, 0, -1]].tolist()
        return cls(
            len(scores),
            best_points,
            batch["seq"][best_idx].as_py(),
            max(run_lengths),
            first,
            last,
            run_lengths[0],
            run_lengths[-1],
        )

    def then(self, other: "Stretch") -> "Stretch":
        """Merge this segment with the one that immediately follows it."""
        merged_run = (
            self.closing_rise + other.opening_rise
            if other.first_points > self.last_points
            else 0
        )
        best_segment = other if other.best_points > self.best_points else self
        return Stretch(
            self.game_count + other.game_count,
            best_segment.best_points,
            best_segment.best_seq,
            max(self.longest_rise, other.longest_rise, merged_run),
            self.first_points,
            other.last_points,
            (
                merged_run
                if merged_run and self.opening_rise == self.game_count
                else self.opening_rise
            ),
            (
                merged_run
                if merged_run and other.closing_rise == other.game_count
                else other.closing_rise
            ),
        )

    def highlights(self) -> tuple[int, float, int, int]:
        """Return the highlight fields without the boundary state."""
        return self.game_count, self.best_points, self.best_seq, self.longest_rise
