"""Find and remove passages that are exact or near duplicates of text in an earlier document.

1. For each of several hash functions, compact windows group all passages of a text by their
   min-hash. Each window is matched with the first occurrence of its min-hash in the corpus.
2. An interval join finds the spans where `min_agreeing` windows overlap and align with the same
   source position. Only those words are fetched and compared with the source shingle by shingle.
3. The first occurrence of a min-hash may not contain the whole passage. So where the windows of
   all hash functions are shared and step 2 found no match, all documents sharing them compare
   fingerprints. This guarantees that an exactly duplicated passage remains in at most one document.
4. Where `min_agreeing` windows occur in earlier documents and words have not been removed yet, the
   shingles of all those documents are indexed. A passage with enough known shingles is compared
   with a growing set of candidate sources that contain one of its probes (see `passage_probes`),
   until it is removed or the candidates are exhausted.

A passage is compared with every candidate only if it consists of common phrases but matches no
earlier passage. Positions are zero-based word offsets, and ends are exclusive. Case and whitespace
are ignored.
"""

from collections.abc import Iterator
from contextlib import AbstractContextManager, ExitStack
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    bool_and,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    exists,
    flatten,
    floor,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from pulseloom.llm import arrays, intervals
from pulseloom.llm.arrays import Columns
from pulseloom.llm.compact_windows import compact_windows
from pulseloom.llm.corpus import (
    document_key,
    let,
    store,
    stored,
    no_broadcast,
    text_or_empty,
)
from pulseloom.llm.holders import (
    BLOCK_SCHEMA,
    RecordBlocks,
    partition_by_hash,
    layout,
    matched,
    occurrence_dtype,
    occurrences,
)
from pulseloom.llm.passage_probes import (
    RARE_SHINGLE_MAX_DOCS,
    KnownShingles,
    choose_probes,
    find_close_pairs,
)
from pulseloom.llm.passage_similarity import find_similar_spans
from pulseloom.llm.tasks import (
    Arrays,
    Batches,
    split_batch,
    map_texts,
    sanitized_text,
    iter_text_chunks,
)
from pulseloom.operators.joins import join_lookup
from pulseloom.session import overridden

# Source spans are padded to allow for inserted words and aligned to page boundaries, so that the
# many documents that repeat one passage request the same few excerpts.
_PAGE_WORDS = 16
_MAX_POSITION = 2**31 - 1
_EXCERPT_KEYS = ["doc_id", "start", "end"]

# Number of additional candidate sources tried in the first pass, and its growth factor per pass.
_INITIAL_SOURCE_LIMIT = 4
_SOURCE_GROWTH_FACTOR = 32

# Number of shingles a task processes at a time when searching for close endpoint pairs and when
# choosing probes, respectively.
_TILE_SHINGLES = 2**18
_PROBED_SHINGLES = 2**15
_ENDPOINT_KEYS = ["shingle", "other", "closer_than"]

_BYTES_PER_WORD = 5
_BYTES_PER_SHINGLE = 8

# Pairs are merged in the task that joined them with their source. By default, Spark skips skew
# handling to avoid an extra shuffle, even when a large share of the corpus repeats one source.
_SKEW_JOIN_CONF = {"spark.sql.adaptive.forceOptimizeSkewedJoin": "true"}

# Scratch tables contain mostly hashes, for which Parquet builds a dictionary only to discard it.
_PLAIN_ENCODING_CONF = {"parquet.enable.dictionary": "false"}


@dataclass(frozen=True)
class PassageSettings:
    """Match criteria and search parameters for passage deduplication.

    With the defaults, a passage exactly at the threshold shares enough min-hashes with its source
    with 99.8% probability. Longer passages get several chances to match.
    """

    min_words: int = 50
    shingle_words: int = 5
    threshold: float = 0.8
    hash_functions: int = 6
    min_agreeing: int = 2
    seed: int = 0

    @property
    def min_shingles(self) -> int:
        return self.min_words - self.shingle_words + 1

    @property
    def max_shingles(self) -> int:
        """Upper bound on the length at which `min_shingles` shared shingles meet the threshold."""
        return int(self.min_shingles / self.threshold) + 1

    @property
    def max_words(self) -> int:
        return self.max_shingles + self.shingle_words - 1


def remove_repeated_passages(
    docs: DataFrame, settings: PassageSettings = PassageSettings()
) -> DataFrame:
    """Remove from each text the passages that also occur in a document with a smaller id.

    Rows with the same id count as one document, and repeats within a document are kept. Rows with
    a null id are neither deduplicated nor used as a source. Null text is returned as an empty
    string, long texts are searched in full, empty input gives empty output, and other columns are
    not read.

    Returns:
        For each row, the `doc_id`, the removed word count `n_removed`, the sorted removed `spans`,
        the `source_ids` of the matching documents, and the remaining `text` with its original
        whitespace.
    """
    typed_docs = docs.select(col("doc_id").cast("long").alias("doc_id"), "text")
    with overridden(docs.sparkSession, _SKEW_JOIN_CONF | _PLAIN_ENCODING_CONF):
        repeats = _find_repeated_spans(
            typed_docs.where(col("doc_id").isNotNull()), settings
        )
    removals = repeats.groupBy("key").agg(
        intervals.merge_intervals().alias("spans"),
        sort_array(collect_set("source_id")).alias("source_ids"),
    )
    spans, text = col("spans"), text_or_empty()
    n_removed = aggregate(
        spans, lit(0), lambda total, span: total + span.end - span.start
    )
    return (
        docs.select(document_key(), "text")
        .join(no_broadcast(store(removals, "cuts")), "key", "left")
        .select(
            "key.doc_id",
            coalesce(n_removed, lit(0)).cast("long").alias("n_removed"),
            *(coalesce(name, array()).alias(name) for name in ("spans", "source_ids")),
            when(spans.isNull(), text)
            .otherwise(_remove_spans(text, spans))
            .alias("text"),
        )
    )


def _find_repeated_spans(docs: DataFrame, settings: PassageSettings) -> DataFrame:
    """Return verified, possibly overlapping spans: document `key`, `source_id`, `start`, `end`."""
    with _match_windows(docs, settings) as matches:
        aligned, shared, seen_earlier = _compute_window_spans(matches, settings)
        aligned = aligned.withColumn("end", col("end") + settings.min_words - 1)
        is_original = col("doc_id") == col("source_id")
        near_repeats = _find_near_repeats(docs, aligned.where(~is_original), settings)
        removed = near_repeats.select("key.doc_id", "start", "end")
        remaining = store(
            _exclude_covered_starts(seen_earlier, removed, settings.max_words), "uncut"
        )
        near_candidates = _find_candidate_and_source_spans(matches, remaining, settings)

    resolved = aligned.where(is_original).select(_EXCERPT_KEYS).union(removed)
    unresolved = store(
        _exclude_covered_starts(shared, resolved, settings.min_words), "unsettled"
    )
    unresolved = unresolved.withColumn("end", col("end") + settings.min_words - 1)
    exact_candidates = _with_source_spans(
        unresolved, aligned.where(~is_original), settings
    )
    requested_spans = exact_candidates.withColumn("exact", lit(True)).unionByName(
        near_candidates.withColumn("exact", lit(False))
    )
    excerpts = _extract_excerpts(docs, requested_spans, settings).withColumns(
        {"excerpt": monotonically_increasing_id(), "size": size("shingles")}
    )
    with stored(excerpts, "suspects") as candidates:
        repeats = near_repeats.unionByName(
            _find_exact_repeats(candidates.where("exact"), settings)
        )
        return _with_remaining_repeats(
            repeats, candidates.where(~col("exact")), settings
        )


def _match_windows(
    docs: DataFrame, settings: PassageSettings
) -> AbstractContextManager[RecordBlocks]:
    """Find windows whose min-hash is in multiple documents, and the `shift` to its first occurrence.

    Windows that match themselves mark an original. Every later copy aligns with it, provided that
    their anchors are unique within the text and therefore unambiguous.
    """

    def iter_windows(batches: Batches) -> Iterator[Columns]:
        return (
            _compute_windows(chunk, settings) for chunk in iter_text_chunks(batches)
        )

    def align_to_source(windows: Columns) -> Columns:
        source_id = windows["first_id"]
        shift = windows["first_place"] - windows["place"]
        can_align = (windows["doc_id"] != source_id) | (
            (shift == 0) & windows["is_unique"]
        )
        return windows | {
            "source_id": source_id,
            "shift": shift,
            "can_align": can_align,
        }

    estimated_words = _collect_sum(docs, octet_length("text")) / _BYTES_PER_WORD
    estimated_windows = (
        2 * estimated_words / settings.min_shingles * settings.hash_functions
    )
    window_dtype = occurrence_dtype(start="i4", end="i4", is_unique="?")
    windows = occurrences(
        docs.select("doc_id", sanitized_text()),
        iter_windows,
        window_dtype,
        estimated_windows,
    )
    return matched(
        windows,
        align_to_source,
        _span_dtype(hash="i8", source_id="i8", shift="i4", can_align="?"),
    )


def _compute_windows(docs: pa.RecordBatch, settings: PassageSettings) -> Columns:
    """Return each compact window as the range of start positions of its minimum-length passages."""
    shingles = arrays.shingles(docs["text"].to_pylist(), settings.shingle_words)
    salts = arrays.mix64(np.arange(settings.hash_functions) + 1 + (settings.seed << 16))
    parts, width = [], settings.min_shingles
    for salt in salts:
        hashes = arrays.RaggedArray(
            arrays.mix64(shingles.values + salt), shingles.bounds
        )
        windows = compact_windows(hashes, width)
        parts.append(
            (hashes.values[hashes.bounds[windows.row] + windows.anchor], *windows)
        )
    min_hash, row, start, anchor, end = map(np.concatenate, zip(*parts))

    distinct, counts = shingles.counted()
    anchors = pd.Index(shingles.values[shingles.bounds[row] + anchor])
    return {
        "hash": min_hash.view(np.int64),
        "doc_id": docs["doc_id"].to_numpy()[row],
        "place": anchor,
        "asks": True,
        "start": np.maximum(start, anchor - width + 1),
        "end": np.minimum(anchor, end - width) + 1,
        "is_unique": ~anchors.isin(distinct.values[counts > 1]),
    }


def _compute_window_spans(
    matches: RecordBlocks, settings: PassageSettings
) -> tuple[DataFrame, ...]:
    """Return passage start ranges whose windows align, are all shared, or occur in earlier documents.

    Windows from one hash function never share a start, so the number of overlapping windows equals
    the number of matching hash functions.
    """

    def find_window_overlaps(windows: Columns) -> pa.Table:
        windows = _deduplicate_windows(windows)
        min_agreeing = settings.min_agreeing
        alignable = arrays.take(windows, windows["can_align"])
        seen_earlier = arrays.take(windows, windows["source_id"] < windows["doc_id"])
        spans_by_kind = {
            "aligned": intervals.find_overlaps_by_key(
                alignable, ["doc_id", "source_id", "shift"], min_agreeing
            ),
            "shared": intervals.find_overlaps_by_key(
                windows, ["doc_id"], settings.hash_functions
            ),
            "borrowed": intervals.find_overlaps_by_key(
                seen_earlier, ["doc_id"], min_agreeing
            ),
        }
        return pa.concat_tables(
            (
                table.append_column("kind", pa.repeat(kind, len(table)))
                for kind, table in spans_by_kind.items()
            ),
            promote_options="default",
        )

    schema = (
        "doc_id bigint, source_id bigint, shift int, start int, end int, kind string"
    )
    spans = store(matches.apply(find_window_overlaps, schema), "window-spans")
    return (
        spans.where("kind = 'aligned'").drop("kind"),
        spans.where("kind = 'shared'").select(_EXCERPT_KEYS),
        spans.where("kind = 'borrowed'").select(_EXCERPT_KEYS),
    )


def _find_near_repeats(
    docs: DataFrame, aligned: DataFrame, settings: PassageSettings
) -> DataFrame:
    def align_to_page(position_col: str, page_offset: int) -> Column:
        page = floor((col(position_col) + col("shift")) / _PAGE_WORDS) + page_offset
        return (greatest(page, lit(0)) * _PAGE_WORDS).cast("int")

    source_span = {
        "source_start": align_to_page("start", -1),
        "source_end": align_to_page("end", 2),
    }
    aligned = aligned.withColumns(source_span).drop("shift")
    source_keys = ["source_id", *source_span]
    requested_spans = aligned.unionByName(
        aligned.select(source_keys).toDF(*_EXCERPT_KEYS), allowMissingColumns=True
    )
    with stored(
        _extract_excerpts(docs, requested_spans, settings, packed=True), "excerpts"
    ) as excerpts:
        sources = excerpts.where("source_id IS NULL").select(*_EXCERPT_KEYS, "shingles")
        pairs = excerpts.join(
            no_broadcast(sources.toDF(*source_keys, "source_shingles")), source_keys
        )
        similar = _find_similar_passages(
            pairs.withColumn("margin", lit(0)), "key", settings
        )
        return store(similar.hint("rebalance"), "near-repeats")


def _exclude_covered_starts(
    starts: DataFrame, covered: DataFrame, words: int
) -> DataFrame:
    """Drop from `starts` the positions where a passage of length `words` fits in a `covered` span."""
    covered_starts = covered.withColumn("end", col("end") - (words - 1)).where(
        "start < end"
    )
    gaps = intervals.find_gaps(coalesce("inside", array()), lit(_MAX_POSITION))
    return (
        starts.groupBy("doc_id")
        .agg(intervals.collect_intervals().alias("spans"))
        .join(
            covered_starts.groupBy("doc_id").agg(
                intervals.merge_intervals().alias("inside")
            ),
            "doc_id",
            "left",
        )
        .select("doc_id", inline(intervals.find_overlaps(concat("spans", gaps), 2)))
    )


def _with_source_spans(
    spans: DataFrame, aligned: DataFrame, settings: PassageSettings
) -> DataFrame:
    """Return `spans` plus their aligned source spans, which an exact copy needs to match against."""
    alignments = aligned.withColumnsRenamed({"start": "link_start", "end": "link_end"})
    source_spans = spans.join(no_broadcast(alignments), "doc_id").select(
        col("source_id").alias("doc_id"),
        greatest(greatest("start", "link_start") + col("shift"), lit(0)).alias("start"),
        (least("end", "link_end") + col("shift")).alias("end"),
    )
    valid_sources = source_spans.where(col("end") - col("start") >= settings.min_words)
    merged = (
        spans.unionByName(valid_sources)
        .groupBy("doc_id")
        .agg(intervals.merge_intervals().alias("spans"))
    )
    return merged.select("doc_id", inline("spans"))


def _extract_excerpts(
    docs: DataFrame,
    requested_spans: DataFrame,
    settings: PassageSettings,
    packed: bool = False,
) -> DataFrame:
    """Return the `shingles` of each requested word span, with its document's `key`.

    If `packed`, shingles are returned as binary. Spark stores and shuffles that much faster than an
    array, but a join copies the full value for every match, so it suits excerpts used in full.
    """

    def compute_shingles(texts: list[str]) -> Arrays:
        shingles = arrays.shingles(texts, settings.shingle_words)
        if packed:
            return [
                arrays.byte_slices(
                    shingles.values, shingles.bounds * _BYTES_PER_SHINGLE
                )
            ]
        return [
            arrays.RaggedArray(
                shingles.values.view(np.int64), shingles.bounds
            ).to_arrow()
        ]

    span_struct = struct(*requested_spans.drop("doc_id").columns)
    spans = requested_spans.groupBy("doc_id").agg(
        collect_set(span_struct).alias("spans")
    )
    texts = (
        join_lookup(no_broadcast(docs), spans, ["doc_id"])
        .select("doc_id", document_key(), "text", "spans")
        .distinct()
    )
    schema = "shingles binary" if packed else "shingles array<bigint>"
    return (
        map_texts(texts, compute_shingles, schema, ["doc_id", "key", "spans"])
        .select("doc_id", "key", inline("spans"), "shingles")
        .withColumn(
            "shingles",
            _slice_shingles("shingles", col("start"), col("end"), settings, packed),
        )
    )


def _find_exact_repeats(excerpts: DataFrame, settings: PassageSettings) -> DataFrame:
    """Find spans of `min_words`-word n-grams that also occur in an earlier document's excerpt."""

    def iter_fingerprints(batches: Batches) -> Iterator[Columns]:
        for chunk, shingles in _iter_shingle_chunks(batches, "shingles"):
            ngrams = arrays.hash_ngrams(shingles, settings.min_shingles)
            columns = _take_rows(chunk, ngrams.owners, "doc_id", "content", "start")
            position = columns["start"] + arrays.positions_within_rows(ngrams.lengths)
            yield columns | {
                "hash": ngrams.values.view(np.int64),
                "place": position,
                "asks": True,
            }

    def select_repeats(ngrams: Columns) -> Columns:
        ngrams = arrays.take(ngrams, ngrams["first_id"] < ngrams["doc_id"])
        span = {"start": ngrams["place"], "end": ngrams["place"] + settings.min_words}
        return ngrams | span | {"source_id": ngrams["first_id"]}

    def merge_spans(ngrams: Columns) -> pa.Table:
        return intervals.find_overlaps_by_key(
            ngrams, ["doc_id", "content", "source_id"], 1
        )

    # A span requested for another text with the same id may extend past the end of this one.
    excerpts = excerpts.where(col("size") >= settings.min_shingles)
    rows = excerpts.select("key.*", "start", "shingles")
    count = _collect_sum(excerpts, "size")
    ngrams = occurrences(rows, iter_fingerprints, occurrence_dtype(content="i8"), count)
    with matched(
        ngrams, select_repeats, _span_dtype(content="i8", source_id="i8")
    ) as repeats:
        schema = "doc_id bigint, content bigint, source_id bigint, start int, end int"
        spans = repeats.apply(merge_spans, schema).withColumn(
            "key", struct("doc_id", "content")
        )
        return store(spans.drop("doc_id", "content"), "exact-repeats")


def _find_candidate_and_source_spans(
    matches: RecordBlocks, remaining: DataFrame, settings: PassageSettings
) -> DataFrame:
    """Return the spans of the remaining near-duplicate candidates and all their possible sources."""
    window_dtype = occurrence_dtype(end="i4")
    buckets = matches.buckets

    def flag_query_windows(windows: Columns, spans: pa.Table) -> pa.Table:
        codes = pd.factorize(
            np.concatenate([spans["doc_id"].to_numpy(), windows["doc_id"]])
        )[0]
        # Pack the document into the high bits so one binary search finds every window's next span.
        span_offsets, window_offsets = np.split(codes << 32, [len(spans)])
        starts, ends = (
            np.sort(span_offsets + spans[name].to_numpy()) for name in ("start", "end")
        )
        next_span = np.searchsorted(
            ends, window_offsets + windows["start"], side="right"
        )
        overlaps_remaining = (
            np.append(starts, 2**62)[next_span] < window_offsets + windows["end"]
        )
        is_query = overlaps_remaining & (windows["source_id"] < windows["doc_id"])
        flagged = windows | {"place": windows["start"], "asks": is_query}
        return pa.Table.from_batches(
            partition_by_hash([flagged], window_dtype, buckets)
        )

    def select_source_windows(windows: Columns) -> Columns:
        windows = arrays.take(windows, windows["doc_id"] < windows["last_id"])
        return windows | {"start": windows["place"]}

    def find_window_overlaps(windows: Columns) -> pa.Table:
        return intervals.find_overlaps_by_key(
            _deduplicate_windows(windows), ["doc_id"], settings.min_agreeing
        )

    windows = RecordBlocks(
        matches.apply_with(remaining, flag_query_windows, BLOCK_SCHEMA),
        window_dtype,
        buckets,
    )
    with matched(windows, select_source_windows, _span_dtype(hash="i8")) as sources:
        source_spans = store(
            sources.apply(find_window_overlaps, "doc_id bigint, start int, end int"),
            "held-spans",
        )
    return (
        source_spans.union(remaining)
        .withColumn("end", col("end") + settings.max_words - 1)
        .groupBy("doc_id")
        .agg(intervals.merge_intervals().alias("spans"))
        .select("doc_id", inline("spans"))
    )


def _with_remaining_repeats(
    repeats: DataFrame, excerpts: DataFrame, settings: PassageSettings
) -> DataFrame:
    """Extend `repeats` with the other passages similar to one in an earlier document's excerpt."""
    # From here on, positions are relative to the `origin` of their excerpt.
    excerpts = excerpts.withColumnRenamed("start", "origin").drop("end", "exact")
    with ExitStack() as stack:
        with _find_shared_positions(excerpts) as positions:
            word_count = col("size") + settings.shingle_words - 1
            remaining = _with_removed_spans(excerpts, repeats).where(
                ~_is_span_removed(lit(0), word_count)
            )
            probes = store(_build_probes(positions, remaining, settings), "probes")
            if probes.isEmpty():
                return repeats
            source_index = _sources(
                _select_probed_positions(positions, probes), "is_close_end"
            )
            sources = stack.enter_context(stored(source_index, "sources"))
        probes, sources = _with_shorter_sources(probes, sources, excerpts, settings)
        return _with_probed_repeats(repeats, probes, sources, excerpts, settings)


def _with_probed_repeats(
    repeats: DataFrame,
    probes: DataFrame,
    sources: DataFrame,
    excerpts: DataFrame,
    settings: PassageSettings,
) -> DataFrame:
    """Extend `repeats` by matching `probes` against more buckets of `sources` in each pass."""
    previous_limit, limit = 0, _INITIAL_SOURCE_LIMIT
    while not probes.isEmpty():
        source_batch = sources.where(col("lot").between(previous_limit, limit - 1))
        with stored(_pairs(probes, source_batch, settings), "pairs") as pairs:
            similar = _verified(
                _filter_by_endpoints(pairs, excerpts), excerpts, settings
            )
        repeats = repeats.unionByName(similar)
        pending = probes.where(col("holders") > limit)
        if pending.isEmpty():
            break
        # No probed passage was removed before this pass, so only documents with new spans can
        # have probes to drop.
        changed = repeats.join(no_broadcast(similar.select("key")), "key", "left_semi")
        removals = _with_removed_spans(excerpts, changed).select(
            "excerpt", "origin", "cut"
        )
        pending = pending.join(no_broadcast(removals), "excerpt").where(
            ~_is_span_removed(col("start"), col("end"))
        )
        probes = store(pending.drop("origin", "cut"), "probes")
        previous_limit = limit
        limit = limit * _SOURCE_GROWTH_FACTOR
    return repeats


def _find_shared_positions(excerpts: DataFrame) -> AbstractContextManager[RecordBlocks]:
    """Find the positions of shingles that occur in multiple documents.

    A run of one repeated word is collapsed into a single range from `low` to `high`. Otherwise two
    such runs would match at every shift.
    """

    def iter_positions(batches: Batches) -> Iterator[Columns]:
        for chunk, shingles in _iter_shingle_chunks(batches, "shingles"):
            hashes = shingles.values.view(np.int64)
            run_starts = np.flatnonzero(
                arrays.changes(hashes) | arrays.changes(shingles.owners)
            )
            rows = shingles.owners[run_starts]
            lengths = np.diff(run_starts, append=len(hashes))
            low = run_starts - shingles.bounds[rows]
            runs = {
                "hash": hashes[run_starts],
                "place": low,
                "high": low + lengths - 1,
                "asks": True,
            }
            yield _take_rows(chunk, rows, "doc_id", "excerpt") | runs

    def build_index_entries(positions: Columns) -> Columns:
        # A shingle's last document is never a source, but counts in the close endpoint search.
        is_source = (positions["doc_id"] < positions["last_id"]) | (
            positions["holders"] > RARE_SHINGLE_MAX_DOCS
        )
        return positions | {
            "shingle": positions["hash"],
            "low": positions["place"],
            "is_source": is_source,
        }

    rows = excerpts.select("doc_id", "excerpt", "shingles")
    count = _collect_sum(excerpts, "size")
    positions = occurrences(
        rows, iter_positions, occurrence_dtype(excerpt="i8", high="i4"), count
    )
    index_fields = {"shingle": "i8", "first_id": "i8", "holders": "i8"}
    entry_dtype = layout(
        **index_fields, doc_id="i8", excerpt="i8", low="i4", high="i4", is_source="?"
    )
    return matched(positions, build_index_entries, entry_dtype)


def _select_probed_positions(positions: RecordBlocks, probes: DataFrame) -> DataFrame:
    """Return a row for each position a probe can match, filtering out the rest within each block.

    `is_close_end` marks positions that the search for shorter sources may need. All positions of a
    hot shingle are kept and left for the joins to filter.
    """

    def filter_block(entries: Columns, queries: pa.Table | None) -> pa.Table:
        is_probed = is_close_end = np.ones(len(entries["shingle"]), bool)
        if queries is not None:
            row = pd.Index(queries["hash"].to_numpy()).get_indexer(entries["shingle"])
            entries = arrays.take(entries, row >= 0)
            row = row[row >= 0]
            is_close_end = queries["is_close_end"].to_numpy()[row]
            is_probed = is_close_end | (
                entries["doc_id"] < queries["last_id"].to_numpy()[row]
            )
        is_probed = is_probed & entries.pop("is_source")
        return pa.table(
            arrays.take(entries | {"is_close_end": is_close_end}, is_probed)
        )

    queries = probes.groupBy(col("shingle").alias("hash")).agg(
        F.max("doc_id").alias("last_id"),
        (F.count("closer_than") > 0).alias("is_close_end"),
    )
    schema = (
        "shingle bigint, first_id bigint, holders bigint, doc_id bigint, excerpt bigint, "
        "low int, high int, is_close_end boolean"
    )
    return positions.apply_by_hash(queries, filter_block, schema)


def _sources(positions: DataFrame, *extra_columns: str) -> DataFrame:
    """Assign each indexed shingle position a bucket (`lot`) that determines when it is tried."""
    # Hash buckets order a frequent shingle's documents without sorting them in a single task.
    bucket = pmod(xxhash64("doc_id"), col("holders"))
    return positions.select(
        "shingle",
        col("doc_id").alias("source_id"),
        col("excerpt").alias("source"),
        "low",
        "high",
        when(col("doc_id") == col("first_id"), 0).otherwise(bucket).alias("lot"),
        *extra_columns,
    )


def _with_shorter_sources(
    probes: DataFrame,
    sources: DataFrame,
    excerpts: DataFrame,
    settings: PassageSettings,
) -> tuple[DataFrame, DataFrame]:
    """Assign a synthetic shingle to each probe for two endpoints `closer_than` some distance.

    Its posting list contains the positions where both endpoints are that close. Each query runs
    once, however many copies of a passage need it. If most positions match, the probe is left
    unchanged and uses all sources of its original shingle.
    """
    endpoints = sources.where("is_close_end")
    sources = sources.drop("is_close_end")
    proximity_probes = probes.where(col("closer_than").isNotNull())
    if proximity_probes.isEmpty():
        return probes, sources

    queries = store(
        proximity_probes.select("first_id", *_ENDPOINT_KEYS).distinct(), "wishes"
    )
    source_spans = (
        join_lookup(
            endpoints, queries.select("shingle", "first_id").distinct(), ["shingle"]
        )
        .groupBy(
            "first_id", col("source_id").alias("doc_id"), col("source").alias("excerpt")
        )
        .agg(
            greatest(F.min("low") - settings.max_shingles, lit(0)).alias("start"),
            (F.max("high") + settings.max_words).alias("end"),
        )
    )
    with stored(source_spans, "holders") as source_spans:
        matches = store(
            _close_ends(source_spans, queries, excerpts, settings), "shorter-sources"
        )
    index = matches.groupBy("shingle").agg(
        F.min("doc_id").alias("first_id"),
        F.count("*").alias("holders"),
        bool_and(col("doc_id").isNotNull()).alias("is_listed"),
    )
    lookup = index.select(col("shingle").alias("name"), struct("*").alias("list"))
    replacements = {
        name: when(col("list.is_listed"), col("list")[name]).otherwise(col(name))
        for name in ("shingle", "first_id", "holders")
    }
    rewritten_probes = (
        join_lookup(
            proximity_probes.withColumn("name", xxhash64(*_ENDPOINT_KEYS)),
            lookup,
            ["name"],
        )
        .withColumns(
            replacements | {"other": when(~col("list.is_listed"), col("other"))}
        )
        .select(probes.columns)
    )
    probes = probes.where(col("closer_than").isNull()).union(
        store(rewritten_probes, "probes")
    )
    shorter_sources = store(
        _sources(join_lookup(matches, index.where("is_listed"), ["shingle"])), "sources"
    )
    return probes, sources.unionByName(shorter_sources)


def _close_ends(
    holders: DataFrame,
    wishes: DataFrame,
    excerpts: DataFrame,
    settings: PassageSettings,
) -> DataFrame:
    """Find positions in the source spans (`holders`) that match a proximity query (`wishes`).

    Spans and queries are paired on `first_id`. A row with a null position marks a query that most
    positions match.
    """

    def search_tile(spans: pa.Table, queries: pa.Table) -> pa.Table:
        endpoints = [queries[name].to_numpy() for name in _ENDPOINT_KEYS]
        results = []
        for chunk, hashes in _iter_shingle_chunks(
            spans.combine_chunks().to_batches(), "shingles"
        ):
            shingles = arrays.RaggedArray(hashes.values.view(np.int64), hashes.bounds)
            positions, pairs, unselective_pairs = find_close_pairs(shingles, *endpoints)
            rows = shingles.owners[positions]
            low = np.int32(
                positions - shingles.bounds[rows] + chunk["start"].to_numpy()[rows]
            )
            ids = _take_rows(chunk, rows, "doc_id", "excerpt")
            results.append(
                pa.table({"shingle": queries["name"].take(pairs), **ids, "low": low})
            )
            results.append(
                pa.table({"shingle": queries["name"].take(unselective_pairs)})
            )
        return pa.concat_tables(results, promote_options="default")

    start, end = col("start"), col("end")
    tile_count = ceil(F.sum(end - start) / _TILE_SHINGLES).alias("tiles")
    tiled = join_lookup(
        holders, holders.groupBy("first_id").agg(tile_count), ["first_id"]
    )
    tiled = tiled.withColumn("tile", pmod(xxhash64("excerpt"), col("tiles")))
    tiles = tiled.select("first_id", "tile").distinct().toDF("tile_id", "tile_no")
    wishes = wishes.withColumnRenamed("first_id", "tile_id").join(
        no_broadcast(tiles), "tile_id"
    )
    return (
        tiled.join(no_broadcast(excerpts.select("excerpt", "shingles")), "excerpt")
        .withColumn("shingles", _slice_shingles("shingles", start, end, settings))
        .groupBy("first_id", "tile")
        .cogroup(
            wishes.withColumn("name", xxhash64(*_ENDPOINT_KEYS)).groupBy(tiles.columns)
        )
        .applyInArrow(
            search_tile, "shingle bigint, doc_id bigint, excerpt bigint, low int"
        )
        .withColumn("high", col("low"))
    )


def _build_probes(
    positions: RecordBlocks, remaining: DataFrame, settings: PassageSettings
) -> DataFrame:
    """Build the probe shingles for each remaining passage from `start` to `end`.

    Any source must contain at least one of them. `opens` is true for a passage's first shingle,
    false for its last, and null for an interior one.
    """

    def build_block_probes(runs: Columns, excerpts: pa.Table) -> pa.Table:
        row = pd.Index(excerpts["excerpt"].to_numpy()).get_indexer(runs["excerpt"])
        known_idx = np.flatnonzero((row >= 0) & (runs["first_id"] < runs["doc_id"]))
        known_idx = known_idx[
            np.argsort((row[known_idx] << 32) + runs["low"][known_idx])
        ]
        split_points = np.searchsorted(
            row[known_idx], row[known_idx[_PROBED_SHINGLES::_PROBED_SHINGLES]]
        )
        runs |= {"row": row}
        return pa.concat_tables(
            _build_probe_table(
                {name: values[part] for name, values in runs.items()},
                excerpts,
                settings,
            )
            for part in np.split(known_idx, np.unique(split_points))
        )

    schema = (
        "doc_id bigint, excerpt bigint, shingle bigint, holders bigint, first_id bigint, "
        "opens boolean, place int, other bigint, closer_than int, start int, end int"
    )
    return positions.apply_with(
        remaining.select("doc_id", "excerpt", "origin", "cut"),
        build_block_probes,
        schema,
    )


def _build_probe_table(
    runs: Columns, excerpts: pa.Table, settings: PassageSettings
) -> pa.Table:
    """Build probes from runs of known shingles, which must be sorted by excerpt `row` and `low`."""
    run_lengths = runs["high"] - runs["low"] + 1
    run_idx = np.arange(len(run_lengths)).repeat(run_lengths)
    fields = {
        name: runs[name][run_idx]
        for name in ("row", "low", "high", "shingle", "holders")
    }
    position = (fields["low"] + arrays.positions_within_rows(run_lengths)).astype(
        np.int32
    )

    # Pack the row into the high bits so one binary search finds each position's preceding removal.
    removals = excerpts["cut"].combine_chunks()
    offsets, removals = (
        np.arange(len(removals)).repeat(removals.value_lengths().to_numpy()) << 32,
        removals.flatten(),
    )
    origin = (fields["row"] << 32) + excerpts["origin"].to_numpy()[fields["row"]]
    starts, ends = (
        np.append(-1, offsets + removals.field(name).to_numpy())
        for name in ("start", "end")
    )
    removal_end = (
        ends[np.searchsorted(starts, origin + position, side="right") - 1] - origin
    )
    known = KnownShingles(
        **fields, place=position, cut_until=removal_end - settings.shingle_words + 1
    )

    probe, other, first, last, is_endpoint, closer_than = choose_probes(
        known, settings.min_shingles, settings.max_shingles, settings.threshold
    )
    passthrough_columns = ("doc_id", "excerpt", "shingle", "holders", "first_id")
    return pa.table(
        {
            **{name: runs[name][run_idx[probe]] for name in passthrough_columns},
            "opens": pa.array(probe == first, mask=~is_endpoint),
            "place": np.where(probe == first, known.high[probe], known.low[probe]),
            "other": pa.array(known.shingle[other], mask=other < 0),
            "closer_than": pa.array(
                closer_than.astype(np.int32), mask=closer_than == 0
            ),
            "start": position[first],
            "end": position[last] + settings.shingle_words,
        }
    )


def _with_removed_spans(rows: DataFrame, repeats: DataFrame) -> DataFrame:
    """Add a `cut` column with the merged spans of `repeats` in each row's document."""
    removals = repeats.groupBy("key").agg(intervals.merge_intervals().alias("cut"))
    return rows.join(no_broadcast(removals), "key", "left").withColumn(
        "cut", coalesce("cut", array())
    )


def _is_span_removed(start: Column, end: Column) -> Column:
    start, end = col("origin") + start, col("origin") + end
    return exists("cut", lambda span: (span.start <= start) & (end <= span.end))


def _pairs(
    probes: DataFrame, sources: DataFrame, settings: PassageSettings
) -> DataFrame:
    """Pair passages with each earlier source position matching a probe, and compute the `shift`."""
    start, end, position, is_start = map(col, ("start", "end", "place", "opens"))
    run_extent = col("high") - col("low")
    # A passage includes only as much of a repeated-word run as its source contains.
    clipped_start = least(
        greatest(start, position - run_extent), end - settings.min_words
    )
    clipped_end = least(end, position + run_extent + settings.shingle_words)
    passage_columns = [
        (when(is_start, col("high")).otherwise(col("low")) - position).alias("shift"),
        when(is_start, clipped_start).otherwise(start).alias("start"),
        when(~is_start, greatest(clipped_end, start + settings.min_words))
        .otherwise(end)
        .alias("end"),
    ]
    pairs = (
        probes.groupBy("doc_id", "excerpt", "shingle", "place", "opens", "other")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .join(no_broadcast(sources), "shingle")
        .where("source_id < doc_id")
        .select("excerpt", "source_id", "source", "other", *passage_columns)
        .withColumn("stretch", floor(start / (2 * settings.max_words)))
    )
    return _merge_nearby_passages(pairs, "other")


def _filter_by_endpoints(pairs: DataFrame, excerpts: DataFrame) -> DataFrame:
    """Keep pairs whose source also contains the passage's `other` endpoint, if one is specified."""
    other = col("other")
    return (
        pairs.join(_alias_shingles(excerpts, "source"), "source")
        .where(other.isNull() | array_contains("source_shingles", other))
        .drop("other", "source_shingles")
    )


def _merge_nearby_passages(pairs: DataFrame, *extra_columns: str) -> DataFrame:
    """Merge the passages that start close together and have the same shift to the same source."""
    return pairs.groupBy(
        "excerpt", "source_id", "source", "shift", "stretch", *extra_columns
    ).agg(F.min("start").alias("start"), F.max("end").alias("end"))


def _verified(
    pairs: DataFrame, excerpts: DataFrame, settings: PassageSettings
) -> DataFrame:
    """Compare passages with the source positions their probes matched and return similar spans."""
    start, end, shift, origin = map(col, ("start", "end", "shift", "origin"))
    source_start, padded_start = (
        greatest(start + shift - padding, lit(0)) for padding in (0, _PAGE_WORDS)
    )
    source_slice = _slice_shingles(
        "source_shingles", padded_start, end + shift + _PAGE_WORDS, settings
    )
    candidates = (
        _merge_nearby_passages(pairs)
        .withColumnRenamed("excerpt", "own")
        .join(_alias_shingles(excerpts, "source"), "source")
        .withColumns(
            {"source_shingles": source_slice, "margin": source_start - padded_start}
        )
        .join(_alias_shingles(excerpts, "own"), "own")
        .withColumn("shingles", _slice_shingles("own_shingles", start, end, settings))
    )
    origins = excerpts.select(col("excerpt").alias("own"), "key", "origin")
    similar = (
        _find_similar_passages(candidates, "own", settings)
        .join(no_broadcast(origins), "own")
        .groupBy("key", (origin + start).alias("start"), (origin + end).alias("end"))
        .agg(F.min("source_id").alias("source_id"))
    )
    return store(similar, "further-repeats")


def _find_similar_passages(
    pairs: DataFrame, name: str, settings: PassageSettings
) -> DataFrame:
    """Find the spans, offset by `start`, where `shingles` are similar to `source_shingles`.

    Each span includes its `source_id` and the column `name`. For `margin`, see `find_similar_spans`.
    """
    output_schema = pairs.select(name, "source_id", "start", "end").schema

    def compare_batches(batches: Batches) -> Batches:
        for chunk, shingles, source_shingles in _iter_shingle_chunks(
            batches, "shingles", "source_shingles"
        ):
            rows, first, last = find_similar_spans(
                shingles,
                source_shingles,
                chunk["margin"].to_numpy(),
                settings.min_shingles,
                settings.threshold,
            )
            span = chunk["start"].to_numpy()[rows] + [
                first,
                last + settings.shingle_words,
            ]
            columns = [chunk[name].take(rows), chunk["source_id"].take(rows)]
            yield pa.record_batch(
                [*columns, *span.astype(np.int32)], names=output_schema.names
            )

    inputs = pairs.select(
        name, "source_id", "start", "margin", "shingles", "source_shingles"
    )
    return inputs.mapInArrow(compare_batches, output_schema)


def _alias_shingles(excerpts: DataFrame, alias: str) -> DataFrame:
    """Alias excerpt shingles for a join. Only the names differ, so Spark reuses one shuffle."""
    return no_broadcast(
        excerpts.select("excerpt", "shingles").toDF(alias, f"{alias}_shingles")
    )


def _slice_shingles(
    shingles_col: str,
    start: Column,
    end: Column,
    settings: PassageSettings,
    packed: bool = False,
) -> Column:
    """Slice a shingle column to the word range from `start` to `end`."""
    count = greatest(end - start - (settings.shingle_words - 1), lit(0))
    if packed:
        return substring(
            shingles_col, start * _BYTES_PER_SHINGLE + 1, count * _BYTES_PER_SHINGLE
        )
    return F.slice(shingles_col, start + 1, count)


def _iter_shingle_chunks(batches: Batches, *names: str) -> Iterator[tuple]:
    """Yield chunks of bounded size, each followed by its named shingle columns as `RaggedArray`."""

    def count_shingles(rows: pa.ListArray | pa.BinaryArray) -> np.ndarray:
        if pa.types.is_list(rows.type):
            return rows.value_lengths().to_numpy()
        return pc.binary_length(rows).to_numpy() // _BYTES_PER_SHINGLE

    def to_ragged_array(rows: pa.ListArray | pa.BinaryArray) -> arrays.RaggedArray:
        is_list = pa.types.is_list(rows.type)
        buffer = rows.flatten().to_numpy() if is_list else b"".join(rows.to_pylist())
        return arrays.RaggedArray(
            np.frombuffer(buffer, np.uint64),
            arrays.lengths_to_offsets(count_shingles(rows)),
        )

    for batch in batches:
        counts = sum(count_shingles(batch[name]) for name in names)
        for chunk in split_batch(batch, _BYTES_PER_SHINGLE * counts.astype(np.int64)):
            yield chunk, *(to_ragged_array(chunk[name]) for name in names)


def _take_rows(chunk: pa.RecordBatch, rows: np.ndarray, *names: str) -> Columns:
    return {name: chunk[name].to_numpy()[rows] for name in names}


def _deduplicate_windows(windows: Columns) -> Columns:
    """Drop the duplicate windows produced when a document appears in multiple rows."""
    return arrays.take(
        windows, ~pd.Index(arrays.hash_rows(*windows.values())).duplicated()
    )


def _span_dtype(**extra_fields: str) -> np.dtype:
    return layout(**extra_fields, doc_id="i8", start="i4", end="i4")


def _collect_sum(rows: DataFrame, column: Column | str) -> int:
    return rows.agg(F.sum(column)).first()[0] or 0


def _remove_spans(text: Column, spans: Column) -> Column:
    def concat_remaining_words(words: Column) -> Column:
        gaps = intervals.find_gaps(spans, size(words))
        segments = transform(gaps, lambda gap: intervals.slice_by_interval(words, gap))
        return concat_ws("", flatten(segments))

    return let(regexp_extract_all(text, lit(r"\s*\S+\s*"), 0), concat_remaining_words)
