"""Parse raw chat transcripts into turns with a hidden Markov model and render them canonically.

Each line's hidden state is a role plus whether the line starts or continues that role's turn. The
observations are a few line features, mainly a leading candidate speaker marker. A marker alone is
ambiguous: ``Sam:`` could be either role, ``Note:`` is usually not a speaker, and a turn may have no
marker. Turns are therefore decoded from the most likely state sequence for the whole transcript.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm import arrays
from starloom.llm.batches import Columns, apply_arrow_udf, sanitize_text
from starloom.llm.frames import unpack_rows, pack_rows
from starloom.runtime import materialize, temporary_scratch

MAX_ROLES = 32
MAX_FEATURE_VALUES = 4096

# A marker is a name of up to three words: in brackets, before a colon, or as a standalone heading.
_NAME_PATTERN = r"\p{L}[\p{L}\p{N}_.-]{0,24}(?: [\p{L}\p{N}_.-]{1,24}){0,2}"
_MARKER_PATTERN = (
    rf"^\s*+(?:(?:<\|?|\[){_NAME_PATTERN}(?:\|?>|\]):?|(?:#{{1,6}} |\*\*)?{_NAME_PATTERN}(?:\*\*:|:\*\*|:(?!\S))"
    rf"|#{{1,6}} {_NAME_PATTERN}\s*+$) ?"
)
_NUM_FEATURES = 4
_START_STATE = "start"
_SMOOTHING = 0.1


@dataclass(frozen=True)
class TranscriptModel:
    """HMM log probabilities. State ``2r`` starts a turn of role ``r``; ``2r + 1`` continues it.

    ``emissions`` has one row per entry in ``values``, plus a final row of zeros for unknown values.
    """

    roles: tuple[str, ...]
    values: tuple[str, ...]
    initial: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray

    def states(self, features: pa.Array) -> Columns:
        """Decode each transcript's most likely line states from its flattened feature values."""
        values = pa.array(self.values, pa.string())
        value_ids = pc.index_in(features.flatten(), values).fill_null(len(values))
        scores = self.emissions[value_ids.to_numpy().reshape(-1, _NUM_FEATURES)].sum(
            axis=1
        )
        offsets = arrays.sizes_to_offsets(
            features.value_lengths().to_numpy() // _NUM_FEATURES
        )
        return {
            "states": [
                self._viterbi(scores[start:end]) for start, end in pairwise(offsets)
            ]
        }

    def _viterbi(self, scores: np.ndarray) -> list[int]:
        best_scores = self.initial + scores[0]
        backpointers = np.empty((len(scores) - 1, len(best_scores)), np.uint8)
        for line_idx, line_scores in enumerate(scores[1:]):
            candidate_scores = best_scores[:, None] + self.transitions
            backpointers[line_idx] = candidate_scores.argmax(axis=0)
            best_scores = candidate_scores.max(axis=0) + line_scores
        path = [int(best_scores.argmax())]
        for prev_states in backpointers[::-1]:
            path.append(int(prev_states[path[-1]]))
        return path[::-1]


# Fallback model with no known markers. It parses each transcript as a single turn.
UNTRAINED_MODEL = TranscriptModel(
    ("unknown",),
    (),
    np.array([0, -np.inf]),
    np.array([[-np.inf, 0]] * 2),
    np.zeros((1, 2)),
)


def fit_transcript_model(
    labelled_df: DataFrame, turns_column: str = "turns"
) -> TranscriptModel:
    """Fit the model from transition and feature counts in labelled transcripts.

    ``turns_column`` is an array of ``role`` and ``text``, where ``text`` is the raw turn including
    its marker. Transcripts with a null role are skipped. The model keeps the ``MAX_FEATURE_VALUES``
    most frequent feature values; rarer values do not affect any state's score.

    Returns ``UNTRAINED_MODEL`` if there are no labelled turns. Raises ``ValueError`` if there are
    more than ``MAX_ROLES`` roles.
    """

    def split_turn(turn: Column) -> Column:
        return _split_lines(F.make_valid_utf8(F.coalesce(turn["text"], F.lit(""))))

    def label_lines(turn: Column) -> Column:
        return F.transform(
            split_turn(turn),
            lambda _, idx: F.concat(F.least(idx, F.lit(1)), turn["role"]),
        )

    turns = F.col(turns_column)
    sequences_df = labelled_df.filter(
        F.forall(turns, lambda turn: turn["role"].isNotNull())
    ).select(
        F.flatten(F.transform(turns, split_turn)).alias("lines"),
        F.flatten(F.transform(turns, label_lines)).alias("states"),
    )
    lines_df = sequences_df.select(
        F.inline(
            F.arrays_zip(
                F.col("states").alias("state"),
                F.array_prepend("states", _START_STATE).alias("before"),
                _extract_features(F.col("lines")).alias("shown"),
            )
        )
    ).filter(F.col("state").isNotNull())
    with temporary_scratch(labelled_df.sparkSession):
        observations_df = lines_df.select(
            "before", "state", F.explode("shown").alias("value")
        )
        counts_df = materialize(
            observations_df.groupBy("before", "state", "value").count()
        )
        n_roles = counts_df.select(F.substr("state", F.lit(2))).distinct().count()
        if n_roles > MAX_ROLES:
            raise ValueError(f"the labelled turns have more than {MAX_ROLES} roles")
        if not n_roles:
            return UNTRAINED_MODEL
        totals_df = counts_df.groupBy("value").agg(F.sum("count").alias("total"))
        top_values_df = totals_df.orderBy(F.desc("total"), "value").limit(
            MAX_FEATURE_VALUES
        )
        emissions_df = (
            counts_df.join(F.broadcast(top_values_df), "value")
            .groupBy("value", "state")
            .sum("count")
        )
        transitions_df = counts_df.groupBy("before", "state").agg(
            F.sum("count") / _NUM_FEATURES
        )
        return _estimate_model(transitions_df.collect(), emissions_df.collect())


def parse_transcripts(
    transcripts_df: DataFrame, model: TranscriptModel, text_column: str = "text"
) -> DataFrame:
    """Parse each transcript into a new ``turns`` column, an array of ``role`` and ``content``.

    Only each turn's marker and surrounding whitespace are removed. A null or blank transcript has
    no turns. Ties between roles are broken by name, and duplicate rows get identical results.
    """
    text = sanitize_text(f"row.{text_column}")
    df = pack_rows(transcripts_df).withColumn(
        "lines", _split_lines(_strip_whitespace(text))
    )
    features = F.flatten(_extract_features(F.col("lines")))
    df = df.withColumn(
        "states", apply_arrow_udf(model.states, "states array<int>", features)["states"]
    )
    turn_starts = F.transform("states", lambda state, idx: F.when(state % 2 == 0, idx))
    df = df.withColumn("firsts", F.array_compact(turn_starts))
    roles = F.array(*map(F.lit, model.roles))

    def build_turn(start: Column, turn_idx: Column) -> Column:
        end = F.coalesce(F.get("firsts", turn_idx + 1), F.size("lines"))
        raw_text = F.array_join(F.slice("lines", start + 1, end - start), "\n")
        content = F.substr(
            raw_text, F.length(_extract_marker(F.get("lines", start))) + 1
        )
        role = F.get(roles, F.shiftright(F.get("states", start), 1))
        return F.struct(role.alias("role"), _strip_whitespace(content).alias("content"))

    turns = F.when(text.rlike(r"\S"), F.transform("firsts", build_turn)).otherwise(
        F.array()
    )
    return unpack_rows(df, turns=turns)


def render_turns(
    turns: Column, start_token: str = "<|im_start|>", end_token: str = "<|im_end|>"
) -> Column:
    """Render an array of ``role`` and ``content`` as canonical text, empty if there are no turns.

    Delimiters inside a turn are escaped with a space after their first character, so the content
    cannot inject a turn.
    """

    def render_turn(turn: Column) -> Column:
        content = F.coalesce(turn["content"], F.lit(""))
        for delimiter in (start_token, end_token):
            content = F.replace(
                content, F.lit(delimiter), F.lit(f"{delimiter[0]} {delimiter[1:]}")
            )
        return F.concat_ws(
            "", F.lit(start_token), turn["role"], F.lit("\n"), content, F.lit(end_token)
        )

    return F.concat_ws("\n", F.transform(turns, render_turn))


def _split_lines(text: Column) -> Column:
    return F.split(text, r"\r?\n")


def _strip_whitespace(text: Column) -> Column:
    return F.btrim(text, F.lit(" \t\n\v\f\r"))


def _extract_marker(line: Column) -> Column:
    return F.regexp_extract(line, _MARKER_PATTERN, 0)


def _extract_features(lines: Column) -> Column:
    """Return ``_NUM_FEATURES`` values per line, each prefixed with a letter identifying its feature."""

    def classify_ending(line: Column) -> Column:
        last_char = F.right(F.rtrim(line), F.lit(1))
        return F.when(last_char.isin("", ".", "?", "!", ":"), last_char).otherwise("x")

    def featurize_line(line: Column, idx: Column) -> Column:
        marker = _extract_marker(line)
        marker_shape = F.regexp_replace(F.trim(marker), _NAME_PATTERN, "x")
        follows_blank_line = F.coalesce(
            F.trim(F.get(lines, idx - 1)) == "", F.lit(True)
        )
        features = {
            "n": F.lower(F.regexp_extract(marker, _NAME_PATTERN, 0)),
            "s": F.concat(marker_shape, follows_blank_line.cast("string")),
            "l": F.floor(F.log2(F.length(line) - F.length(marker) + 1)),
            "e": classify_ending(line),
        }
        return F.array(
            *(
                F.concat(F.lit(prefix), v.cast("string"))
                for prefix, v in features.items()
            )
        )

    return F.transform(lines, featurize_line)


def _estimate_model(
    transition_rows: Sequence[tuple], emission_rows: Sequence[tuple]
) -> TranscriptModel:
    """Estimate smoothed log probabilities from transition and emission counts.

    A state name is its role prefixed with "0" (starts a turn) or "1" (continues it).
    """
    roles = sorted({state[1:] for _, state, _ in transition_rows})
    states = [
        f"{is_continuation}{role}" for role in roles for is_continuation in (0, 1)
    ]
    state_ids = {name: idx for idx, name in enumerate([*states, _START_STATE])}

    # Any role can start a turn on any line, but a continuation must follow a state of the same role.
    transition_counts = np.zeros((len(states) + 1, len(states)))
    transition_counts[:, ::2] = _SMOOTHING
    transition_counts[np.arange(len(states)), np.arange(len(states)) | 1] = _SMOOTHING
    for prev_state, state, count in transition_rows:
        transition_counts[state_ids[prev_state], state_ids[state]] += count
    state_counts = transition_counts.sum(axis=0)
    with np.errstate(divide="ignore"):
        *transitions, initial = np.log(
            transition_counts / transition_counts.sum(axis=1, keepdims=True)
        )

    counts_by_value: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(len(states)))
    for value, state, count in sorted(emission_rows):
        counts_by_value[value][state_ids[state]] = count
    emission_counts = np.array(list(counts_by_value.values()))
    # Smooth each state's emissions toward the value's overall frequency.
    prior = emission_counts.sum(axis=1, keepdims=True) / state_counts.sum()
    emissions = np.vstack(
        [np.log((emission_counts + prior) / (state_counts + 1)), np.zeros(len(states))]
    )
    return TranscriptModel(
        tuple(roles), tuple(counts_by_value), initial, np.array(transitions), emissions
    )
