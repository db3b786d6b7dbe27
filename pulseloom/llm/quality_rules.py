"""Quality rules that measure how far a document deviates from typical text in its language.

Two histograms are compared with a per-language reference by Jensen-Shannon distance: character
classes, and frequencies of the language's most common words. Lists, menus, all-caps text and
symbol noise are outliers in at least one. Words are delimited by ASCII whitespace.
"""

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    array_max,
    array_position,
    array_remove,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    desc,
    explode,
    flatten,
    from_json,
    get,
    greatest,
    lit,
    log2,
    median,
    octet_length,
    regexp_replace,
    replace,
    row_number,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from pulseloom.llm.corpus import let, split_words, store, text_or_empty
from pulseloom.operators.evaluation import with_column_once

# Common words are binned by rank (1, 2-3, 4-7, ...). By Zipf's law the bins have similar total
# frequencies, so even a short document has words in each.
_NUM_RANK_BINS = 6
_NUM_COMMON_WORDS = 2**_NUM_RANK_BINS - 1
_WEIGHT_PER_DOCUMENT = 2**20

# Character classes: lowercase letters, then uppercase letters, digits and punctuation. Two more
# bins hold spaces and all other characters.
_LOWERCASE_LETTERS = r"\p{Ll}\p{Lm}\p{Lo}\p{M}"
_MINOR_CHAR_CLASSES = (
    r"\p{Lu}\p{Lt}",
    r"\p{N}",
    r""".,;:?'"()\p{Pd}\p{Pi}\p{Pf}、。，""",
)
_NUM_CHAR_CLASSES = len(_MINOR_CHAR_CLASSES) + 3

_SYMBOLS = r"#*$%&|<>"
_REPEAT_NGRAM_SIZE = 3

_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_LANGUAGES_SCHEMA = "array<struct<lang: string, words: array<string>>>"


@dataclass(frozen=True)
class RuleThresholds:
    """Thresholds a document must meet to pass the quality rules.

    Attributes:
        chance_divergence: Allowance for sampling noise. For a document of n words, both squared
            distance thresholds are increased by this value divided by n.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_class_distance: float = 0.22
    max_word_distance: float = 0.25
    chance_divergence: float = 3.0


def apply_rules(
    docs: DataFrame, thresholds: RuleThresholds = RuleThresholds()
) -> DataFrame:
    """Run `evaluate_rules` on every row, using language references built from all of `docs`.

    Null texts have no words and fail. Long texts are not truncated. Each input row, including
    duplicates, produces one output row, so empty input gives empty output. Only `doc_id`, `text`
    and `lang` are read.
    """
    metrics = store(compute_document_metrics(docs, get_common_words(docs)), "measures")
    return evaluate_rules(
        metrics, build_language_references(metrics, thresholds), thresholds
    )


def get_common_words(
    docs: DataFrame, min_words: int = 2000, max_languages: int = 256
) -> dict[str, list[str]]:
    """Return the most common words per `lang` in rank order, weighting all documents equally.

    Only the `max_languages` largest languages with at least `min_words` are returned, which bounds
    the data sent to tasks. Rows with a null `lang` are ignored.
    """
    texts = docs.filter(col("lang").isNotNull()).select("lang", "text")
    word_counts = store(
        with_column_once(texts, "words", split_words(text_or_empty()))
        .withColumn("say", ceil(try_divide(lit(_WEIGHT_PER_DOCUMENT), size("words"))))
        .select("lang", "say", explode("words").alias("word"))
        .groupBy("lang", "word")
        .agg(F.count("*").alias("seen"), F.sum("say").alias("say")),
        "word-counts",
    )
    language_totals = word_counts.groupBy("lang").agg(F.sum("seen").alias("seen"))
    rank_window = Window.partitionBy("lang").orderBy(desc("say"), "word")
    common_words = (
        word_counts.filter(col("word").rlike(r"\A[\p{L}\p{M}]+\z"))
        .withColumn("rank", row_number().over(rank_window))
        .filter(col("rank") <= _NUM_COMMON_WORDS)
        .groupBy("lang")
        .agg(sort_array(collect_list(struct("rank", "word"))).alias("common"))
        .join(language_totals.filter(col("seen") >= min_words), "lang")
    )
    top_languages = common_words.orderBy(desc("seen"), "lang").limit(max_languages)
    return dict(top_languages.select("lang", "common.word").collect())


def compute_document_metrics(
    docs: DataFrame, common_words: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Compute each row's counts, `reference_lang` and two histograms, without a shuffle.

    The reference language is the one with the most `common_words` in the document. The `lang`
    column only breaks ties, so it may be wrong, null or an unknown language.
    """
    texts = _with_char_stats(
        docs.select("doc_id", "lang", text_or_empty().alias("text"))
    )
    words, rare_chars = col("words"), col("rarer")
    lines = F.filter(split("text", "\n"), lambda line: line.rlike(r"\S"))
    counts = {
        "n_words": size(words),
        "word_chars": col("length") - col("blanks") - _count_chars(r"\s", rare_chars),
        "n_symbols": _count_chars(_SYMBOLS, rare_chars),
        "n_dup_lines": let(lines, _count_duplicates),
        "n_repeat_words": _count_repeated_words(words, col("windows")),
    }
    # As separate columns these use codegen; inside a lambda they would be interpreted.
    return (
        texts.withColumn("words", split_words(col("text")))
        .withColumn("windows", _ngram_hashes(words))
        .withColumn("windows", _sort_hashes_if_duplicated(col("windows")))
        .select(
            "doc_id",
            *(count.cast("long").alias(name) for name, count in counts.items()),
            "class_counts",
            _word_histogram(words, common_words).alias("language"),
        )
        .select("doc_id", *_COUNT_COLUMNS, "class_counts", "language.*")
    )


def build_language_references(
    metrics: DataFrame, thresholds: RuleThresholds = RuleThresholds()
) -> DataFrame:
    """Compute each language's median histograms over the documents that pass the base rules."""

    def median_histogram(col_name: str, n_bins: int) -> Column:
        # Round to thousandths so that the exact median needs only a small frequency table.
        counts = [col(col_name)[index] for index in range(n_bins)]
        return array(
            [median(F.round(try_divide(1000.0 * n, sum(counts)))) for n in counts]
        )

    return (
        metrics.filter(~_fails_base_rules(thresholds))
        .groupBy("reference_lang")
        .agg(
            median_histogram("class_counts", _NUM_CHAR_CLASSES).alias(
                "typical_classes"
            ),
            median_histogram("word_counts", _NUM_RANK_BINS + 1).alias("typical_words"),
        )
    )


def evaluate_rules(
    metrics: DataFrame,
    references: DataFrame,
    thresholds: RuleThresholds = RuleThresholds(),
) -> DataFrame:
    """Evaluate document metrics against language references, which may come from another corpus.

    Returns:
        `doc_id` and the counts `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` (non-blank
        lines that duplicate an earlier line) and `n_repeat_words` (words in a repeated trigram);
        `base_failed` if the document is too short or repetitive; `kept` if it passes both the base
        rules and the distance thresholds; and `reference_lang`, `class_distance` and
        `word_distance`. Without words or a reference, distances are null and do not reject a row.
    """
    distances = {
        "class_distance": jensen_shannon_distance(
            col("class_counts"), col("typical_classes")
        ),
        "word_distance": jensen_shannon_distance(
            col("word_counts"), col("typical_words")
        ),
    }

    def exceeds_threshold(distance_col: str, threshold: float) -> Column:
        max_distance = sqrt(
            threshold**2 + try_divide(lit(thresholds.chance_divergence), "n_words")
        )
        return coalesce(col(distance_col) > max_distance, lit(False))

    is_char_outlier = exceeds_threshold("class_distance", thresholds.max_class_distance)
    is_word_outlier = exceeds_threshold("word_distance", thresholds.max_word_distance)
    # Safe to broadcast: there is one row per language, and `get_common_words` caps their number.
    return (
        metrics.join(broadcast(references), "reference_lang", "left")
        .withColumns({**distances, "base_failed": _fails_base_rules(thresholds)})
        .withColumn("kept", ~(col("base_failed") | is_char_outlier | is_word_outlier))
        .select(
            "doc_id",
            *_COUNT_COLUMNS,
            "base_failed",
            "kept",
            "reference_lang",
            *distances,
        )
    )


def jensen_shannon_distance(counts: Column, other_counts: Column) -> Column:
    """Return a distance from 0 (same distribution) to 1 (disjoint), or null if either is empty."""

    def array_sum(values: Column) -> Column:
        return aggregate(values, lit(0.0), lambda acc, value: acc + value)

    def normalize(values: Column) -> Column:
        return let(
            array_sum(values),
            lambda total: transform(values, lambda n: try_divide(n, total)),
        )

    def kl_term(p: Column, q: Column) -> Column:
        return when(p == 0, 0.0).otherwise(p * log2(2 * p / (p + q)))

    terms = zip_with(
        let(counts, normalize),
        let(other_counts, normalize),
        lambda p, q: kl_term(p, q) + kl_term(q, p),
    )
    return sqrt(F.abs(array_sum(terms)) / 2)


def _fails_base_rules(thresholds: RuleThresholds) -> Column:
    n_words = col("n_words")
    too_repetitive = (
        100 * col("n_repeat_words") > thresholds.max_repeat_percent * n_words
    )
    return (n_words < thresholds.min_words) | too_repetitive


def _word_histogram(words: Column, common_words: Mapping[str, Sequence[str]]) -> Column:
    records = [
        {"lang": lang, "words": list(lang_words)}
        for lang, lang_words in common_words.items()
    ]
    languages = from_json(lit(json.dumps(records)), _LANGUAGES_SCHEMA)
    lang_label = col("lang")

    def detect_language(distinct_words: Column) -> Column:
        def score_language(language: Column) -> Column:
            overlap = size(array_intersect(language.words, distinct_words))
            return struct(
                overlap,
                language.lang.eqNullSafe(lang_label),
                language.alias("language"),
            )

        return array_max(transform(languages, score_language)).language

    def build_histogram(matches: Column, language: Column) -> Column:
        ranks = transform(matches, lambda word: array_position(language.words, word))
        bins = let(
            array_remove(ranks, 0),
            lambda valid_ranks: _rank_bin_counts(valid_ranks, size(words)),
        )
        return struct(language.lang.alias("reference_lang"), bins.alias("word_counts"))

    def build_best_language_histogram(matches: Column) -> Column:
        return let(
            let(array_distinct(matches), detect_language),
            lambda best: build_histogram(matches, best),
        )

    all_common_words = sorted(set().union(*common_words.values()))
    return let(
        F.filter(words, lambda word: word.isin(all_common_words)),
        build_best_language_histogram,
    )


def _rank_bin_counts(ranks: Column, n_words: Column) -> Column:
    """Count the `ranks` in each bin, with a final bin for unranked words."""

    def count_bin(bin_index: int) -> Column:
        return size(F.filter(ranks, lambda rank: shiftright(rank, bin_index) == 1))

    return array(*map(count_bin, range(_NUM_RANK_BINS)), n_words - size(ranks))


def _with_char_stats(texts: DataFrame) -> DataFrame:
    """Add each text's `length`, `blanks` (number of spaces) and `class_counts` histogram.

    Also adds `rarer`, the text without lowercase letters or spaces, which is cheap to rescan.
    """
    # Strip the ASCII class first: it is much faster and leaves little input for the Unicode class.
    stripped_text = regexp_replace("text", "[ a-z]+", "")
    base_cols = {
        "length": F.length("text"),
        "blanks": octet_length("text") - octet_length(replace("text", lit(" "))),
        "rarer": regexp_replace(stripped_text, f"[{_LOWERCASE_LETTERS}]+", ""),
    }
    length, n_spaces, rare_chars = map(col, base_cols)
    minor_counts = [
        _count_chars(char_class, rare_chars) for char_class in _MINOR_CHAR_CLASSES
    ]
    n_other = F.length(
        regexp_replace(rare_chars, f"[{''.join(_MINOR_CHAR_CLASSES)}]+", "")
    )
    class_counts = array(
        length - n_spaces - F.length(rare_chars), *minor_counts, n_spaces, n_other
    )
    return texts.withColumns(base_cols).withColumn("class_counts", class_counts)


def _count_chars(char_class: str, text: Column) -> Column:
    return F.length(regexp_replace(text, f"[^{char_class}]+", ""))


def _count_duplicates(values: Column) -> Column:
    return size(values) - size(array_distinct(values))


def _ngram_hashes(words: Column) -> Column:
    """Hash each word n-gram by combining the hashes of its words."""

    def combine_hashes(hashes: Column) -> Column:
        def hash_ngram(value: Column, start: Column) -> Column:
            for offset in range(1, _REPEAT_NGRAM_SIZE):
                value = shiftleft(value, 1).bitwiseXOR(get(hashes, start + offset))
            return value

        return transform(hashes, hash_ngram)

    n_ngrams = greatest(size(words) - _REPEAT_NGRAM_SIZE + 1, lit(0))
    return F.slice(
        let(transform(words, lambda word: xxhash64(word)), combine_hashes), 1, n_ngrams
    )


def _sort_hashes_if_duplicated(hashes: Column) -> Column:
    """Pack each hash (high 32 bits) with its index (low 32) and sort; empty if all are unique."""

    def pack(value: Column, index: Column) -> Column:
        # Arrays with non-nullable elements are sorted as primitives, which is much faster.
        return shiftleft(coalesce(value, lit(0)), 32).bitwiseOR(index)

    sorted_hashes = sort_array(transform(hashes, pack))
    return when(_count_duplicates(hashes) > 0, sorted_hashes).otherwise(array())


def _count_repeated_words(words: Column, packed_hashes: Column) -> Column:
    """Count words in repeated n-grams. Hash matches are verified by text, so the count is exact."""

    def find_duplicates(
        sorted_items: Column, key: Callable[[Column], Column]
    ) -> Column:
        def is_duplicate(item: Column, index: Column) -> Column:
            prev_item = get(sorted_items, index - 1)
            next_item = get(sorted_items, index + 1)
            return (key(item) == key(prev_item)) | (key(item) == key(next_item))

        return F.filter(sorted_items, is_duplicate)

    def resolve_ngram(packed_hash: Column) -> Column:
        start = packed_hash.bitwiseAND(2**31 - 1).cast("int")
        text = concat_ws(
            " ", *(words[start + offset] for offset in range(_REPEAT_NGRAM_SIZE))
        )
        return struct(text.alias("text"), start.alias("start"))

    candidates = transform(
        find_duplicates(packed_hashes, lambda x: shiftright(x, 32)), resolve_ngram
    )
    repeats = let(
        sort_array(candidates), lambda ngrams: find_duplicates(ngrams, lambda x: x.text)
    )
    covered = transform(
        repeats.start, lambda pos: sequence(pos, pos + _REPEAT_NGRAM_SIZE - 1)
    )
    return size(array_distinct(flatten(covered)))
