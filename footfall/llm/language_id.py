"""Language identification by cross-parsing (Ziv and Merhav, 1993).

A text is greedily parsed, left to right, into the longest phrases that occur in a language sample.
Text in the same language needs few phrases. Encoding a phrase takes about log(sample length) bits,
so the phrase count times that logarithm estimates the cross-entropy. The language with the lowest
estimate is predicted.
"""

import math
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    broadcast,
    col,
    collect_list,
    explode,
    lit,
    min_by,
    pmod,
    regexp_extract_all,
    sort_array,
    when,
    xxhash64,
)

from footfall.llm.scratch import store
from footfall.llm.text import unique_column_name, sanitize_text
from footfall.llm.workers import prepare_workers, run_sums

UNDETERMINED = "und"
SAMPLE_CHARS = 150_000
TOTAL_SAMPLE_CHARS = 3_000_000
PASSAGE_CHARS = 200

# A mean phrase length of this many bytes indicates text copied from the sample, rather than text
# that is just in the same language.
COPIED_MATCH_LENGTH = 25

# Texts are split into segments and parsed in vectorised batches. Phrases never span segments.
SEGMENT_BYTES = 256
SEGMENTS_PER_BATCH = 16_384

# Sentinel bytes that cannot occur in normalised text.
PADDING, NO_BYTE = 0, 255
ASCII_NON_LETTERS_TO_SPACE = re.sub(rb"[^A-Za-z\x80-\xff]", b" ", bytes(range(256)))


@dataclass(frozen=True)
class SuffixAutomaton:
    """An automaton that accepts exactly the substrings of a sample.

    A state is an offset into the transition table ``arcs``, and the start state is 0. The table is
    packed so that rows overlap: ``arcs[state + byte]`` is ``next state << 8 | byte`` if the state
    has an arc for that byte. ``dead_end`` is the state reached after consuming the whole sample,
    which has no outgoing arcs.
    """

    arcs: np.ndarray
    dead_end: int
    sample_bytes: int

    @classmethod
    def of(cls, sample: bytes) -> "SuffixAutomaton":
        states = _build_suffix_states(sample)
        offsets, used_slots, offset = [], set(), 0
        for state in states:
            while any(offset + byte in used_slots for byte in state):
                offset += 1
            used_slots.update(offset + byte for byte in state)
            offsets.append(offset)
            offset += 1
        arcs = np.full(offset + 256, NO_BYTE, np.int32)
        for state, offset in zip(states, offsets):
            for byte, target in state.items():
                arcs[offset + byte] = offsets[target] << 8 | byte
        return cls(arcs, offsets[states.index({})], len(sample))

    def count_phrases(self, segments: np.ndarray) -> np.ndarray:
        """Count the longest-match phrases in each column. An unknown byte counts as one phrase."""
        start_arcs = self.arcs[:256]
        restart_states = np.where(
            start_arcs & 255 == np.arange(256), start_arcs >> 8, self.dead_end
        )
        states = np.full(segments.shape[1], self.dead_end, np.int32)
        phrase_counts = np.zeros(segments.shape[1], np.int16)
        for byte in segments:
            arc = self.arcs.take(states + byte)
            match_ends = arc.astype(np.uint8) != byte
            states = np.where(match_ends, restart_states.take(byte), arc >> 8)
            phrase_counts += match_ends
        return phrase_counts


def fit(
    labelled: DataFrame,
    text: str = "text",
    label: str = "lang",
    sample_chars: int = SAMPLE_CHARS,
) -> dict[str, SuffixAutomaton]:
    """Build an automaton for each language from a sample of its labelled texts.

    A sample is at most ``sample_chars`` characters of distinct passages, selected by hash from
    anywhere in the texts, so it is unaffected by row order and duplicates. The combined sample size
    is capped at ``TOTAL_SAMPLE_CHARS``, which bounds the model size. Rows with a null label or no
    letters are ignored; if no rows remain, the model is empty.
    """
    spark = labelled.sparkSession
    prepare_workers(spark)
    texts = (
        labelled.select(
            col(label).cast("string").alias("label"), sanitize_text(text).alias("text")
        )
        .filter(col("label").isNotNull() & col("text").rlike(r"\p{L}"))
        .withColumn("draw", xxhash64("text"))
    )
    target_passages = max(1, sample_chars // PASSAGE_CHARS)
    # Bucket texts by hash and take each bucket's minimum, so sampling is a plain aggregation.
    buckets = texts.groupBy("label", pmod("draw", target_passages).alias("lot"))
    min_hashes = store(buckets.agg(F.min("draw").alias("draw")))
    n_languages = min_hashes.select("label").distinct().count()
    if not n_languages:
        return {}
    max_passages = min(
        target_passages, TOTAL_SAMPLE_CHARS // PASSAGE_CHARS // n_languages
    )
    if not max_passages:
        raise ValueError(f"{label} has {n_languages} values, too many to be languages")

    passages = regexp_extract_all("text", lit(f"(?s).{{1,{PASSAGE_CHARS}}}"), 0)
    sampled_hashes = min_hashes.groupBy("label", col("lot") % max_passages).agg(
        F.min("draw").alias("draw")
    )
    passage_hash = xxhash64("passage")
    samples = (
        texts.join(broadcast(sampled_hashes), ["label", "draw"], "semi")
        .select("label", explode(passages).alias("passage"))
        .groupBy("label", pmod(passage_hash, max_passages))
        .agg(min_by("passage", passage_hash).alias("passage"))
        .groupBy("label")
        .agg(array_join(sort_array(collect_list("passage")), " ").alias("sample"))
    )
    schema = "label string, arcs binary, dead_end long, sample_bytes long"
    automaton_rows = (
        samples.repartition(n_languages).mapInArrow(_build_automata, schema).collect()
    )
    return {
        language: SuffixAutomaton(np.frombuffer(arcs, np.int32), dead_end, sample_bytes)
        for language, arcs, dead_end, sample_bytes in automaton_rows
    }


def identify_language(
    docs: DataFrame, model: dict[str, SuffixAutomaton], text: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``match_length``, computed on each text without truncation.

    ``score``, from 0 to 1, is the predicted language's softmax probability, where one phrase fewer
    makes a language e times as likely. ``match_length`` is that language's mean phrase length in
    bytes; it is near 1 for a script that appears in no sample. Ties are broken by language name,
    ascending. A text that is null or has no letters gets ``und`` and two zeros, as does every text
    if the model is empty.

    This is a row-wise transformation with no shuffle: duplicate rows are preserved, empty input
    produces empty output, and other columns pass through unless an output column has the same name.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    broadcast_model = spark.sparkContext.broadcast(dict(sorted(model.items())))
    output_cols = ["lang_pred", "score", "match_length"]

    @arrow_udf("struct<lang_pred: string, score: double, match_length: double>")
    def cross_parse(texts: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(
            _predict(texts, broadcast_model.value), output_cols
        )

    prediction_col = unique_column_name(docs, "found")
    return (
        docs.withColumn(prediction_col, cross_parse(sanitize_text(text)))
        .withColumns({name: col(prediction_col)[name] for name in output_cols})
        .drop(prediction_col)
    )


def median_match_lengths(
    labelled: DataFrame,
    model: dict[str, SuffixAutomaton],
    text: str = "text",
    label: str = "lang",
) -> dict[str, float]:
    """Return each language's median ``match_length`` on labelled texts held out from ``model``.

    Duplicate texts count once. Texts that are copied from the sample or misclassified are excluded,
    and a language with no remaining texts is omitted.
    """
    texts = labelled.select(
        col(label).cast("string").alias("lang"), sanitize_text(text).alias("text")
    ).filter(col("lang").isNotNull())
    length = col("match_length")
    # Rounding bounds the number of distinct values that the median aggregation has to buffer.
    valid_length = when(
        (col("lang_pred") == col("lang")) & (length < COPIED_MATCH_LENGTH),
        F.round(length, 2),
    )
    medians = (
        identify_language(texts, model)
        .select("lang", xxhash64("text"), valid_length.alias("length"))
        .distinct()
        .groupBy("lang")
        .agg(F.median("length"))
    )
    return {language: median for language, median in medians.collect() if median}


def _build_suffix_states(sample: bytes) -> list[dict[int, int]]:
    """Build the arcs of each state using the online construction of Blumer et al. (1985)."""
    arcs = [{}]
    suffix_links = [-1]
    depths = [0]
    last = 0
    for byte in sample:
        state, last = last, len(arcs)
        arcs.append({})
        suffix_links.append(0)
        depths.append(depths[state] + 1)
        while state >= 0 and byte not in arcs[state]:
            arcs[state][byte] = last
            state = suffix_links[state]
        if state < 0:
            continue
        target = arcs[state][byte]
        if depths[target] == depths[state] + 1:
            suffix_links[last] = target
            continue
        clone = len(arcs)
        arcs.append(dict(arcs[target]))
        suffix_links.append(suffix_links[target])
        depths.append(depths[state] + 1)
        suffix_links[target] = suffix_links[last] = clone
        while state >= 0 and arcs[state][byte] == target:
            arcs[state][byte] = clone
            state = suffix_links[state]
    return arcs


def _build_automata(batches):
    for row in (row for batch in batches for row in batch.to_pylist()):
        automaton = SuffixAutomaton.of(_normalize_text(row["sample"]))
        fields = {
            "label": row["label"],
            **vars(automaton),
            "arcs": automaton.arcs.tobytes(),
        }
        yield pa.RecordBatch.from_pylist([fields])


def _normalize_text(text: str) -> bytes:
    """Return lower-cased, space-padded UTF-8, collapsing runs of ASCII non-letters to one space."""
    letters = text.lower().encode().translate(ASCII_NON_LETTERS_TO_SPACE)
    return b" ".join([b"", *letters.split(), b""])


def _predict(texts: pa.Array, model: dict[str, SuffixAutomaton]) -> list[np.ndarray]:
    if not model:
        return [
            np.full(len(texts), UNDETERMINED),
            np.zeros(len(texts)),
            np.zeros(len(texts)),
        ]
    normalized = [_normalize_text(text) for text in texts.to_pylist()]
    lengths = np.array([len(text) for text in normalized])
    padding = -lengths % SEGMENT_BYTES
    padded = b"".join(
        text + bytes([PADDING]) * pad for text, pad in zip(normalized, padding)
    )
    segments = np.frombuffer(padded, np.uint8).reshape(-1, SEGMENT_BYTES)

    counts = np.empty((len(model), len(segments)), np.int16)
    for start in range(0, len(segments), SEGMENTS_PER_BATCH):
        batch_slice = slice(start, start + SEGMENTS_PER_BATCH)
        columns = np.ascontiguousarray(segments[batch_slice].T)
        counts[:, batch_slice] = [
            automaton.count_phrases(columns) for automaton in model.values()
        ]
    segments_per_text = (lengths + padding) // SEGMENT_BYTES
    phrase_counts = np.array(
        [run_sums(row, segments_per_text) - padding for row in counts]
    )

    # A phrase is encoded as its offset in the sample or as one of 256 literal bytes.
    bits = np.array(
        [math.log2(automaton.sample_bytes + 256) for automaton in model.values()]
    )
    costs = phrase_counts * (bits / bits.max())[:, None]
    best_indices = costs.argmin(axis=0)
    scores = 1 / np.exp(costs.min(axis=0) - costs).sum(axis=0)
    match_lengths = lengths / phrase_counts[best_indices, np.arange(len(texts))]
    has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)
    languages = np.where(
        has_letter, np.array(list(model), object)[best_indices], UNDETERMINED
    )
    return [languages, scores * has_letter, match_lengths * has_letter]
