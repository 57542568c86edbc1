"""Hierarchical language identification: predict the family, then the language within it.

Both stages use one-versus-one linear support vector machines (SVMs) on hashed character bigrams and trigrams. An
SVM trained on only two related languages learns the features that distinguish them. The SVMs are fitted in
parallel, one per task, and prediction is a scan without a shuffle.
"""

import sys
from collections import defaultdict
from collections.abc import Iterator, Mapping
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarterbook.errors import JobError
from quarterbook.llm.corpus import (
    limit_arrow_batches,
    read_corpus_table,
    with_struct_fields,
)
from quarterbook.llm.linear_svm import fit_svm, one_versus_one

UNDETERMINED = "und"

# ISO 639-1 codes by language family. Any other label is treated as its own family.
FAMILIES = {
    "baltic": "lt lv",
    "celtic": "cy ga gd",
    "germanic": "af da de en is nb nl nn no sv",
    "indic": "bn gu hi mr ne pa ur",
    "malayic": "id ms",
    "romance": "ca es fr gl it pt ro",
    "semitic": "am ar he mt",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "turkic": "az kk ky tr uz",
    "uralic": "et fi hu",
}

_BUCKET_BITS = 12
_NUM_FEATURES = 2**_BUCKET_BITS + 1
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SPACE = ord(" ")
_TEXT_BATCH_SIZE = 256
_OVERSAMPLE_MARGIN = 50


class LanguageModel(NamedTuple):
    """The trained languages grouped by family, and a ``weights`` matrix with one column per SVM.

    The SVMs for family pairs come first, followed by those for the language pairs within each family.
    """

    families: tuple[tuple[str, ...], ...]
    weights: np.ndarray


def fit_language_model(
    labelled: DataFrame,
    texts_per_language: int = 1000,
    max_languages: int = 100,
    families: Mapping[str, str] = FAMILIES,
) -> LanguageModel:
    """Fit a model on the ``text`` and ``lang`` columns of labelled documents; no other column is read.

    Each language is trained on at most ``texts_per_language`` distinct texts, sampled by lowest hash so that the
    model does not depend on partitioning. Rows with no label, the label ``und`` or no letters are ignored. To bound
    the model size, more than ``max_languages`` distinct labels raise ``JobError``.
    """
    valid_docs = labelled.select("lang", "text").filter(
        (F.col("lang") != UNDETERMINED) & has_letter("text")
    )
    hashed = valid_docs.withColumn(
        "draw", F.shiftrightunsigned(F.xxhash64("text"), 11) / 2.0**53
    )
    counts = dict(
        hashed.groupBy("lang")
        .agg(F.approx_count_distinct("draw"))
        .limit(max_languages + 1)
        .collect()
    )
    if len(counts) > max_languages:
        raise JobError(
            f"The labels name more than {max_languages} languages. Clean them, or raise max_languages."
        )
    family_groups = _group_by_family(sorted(counts), families)

    # Languages in the same class split its quota, so no SVM trains on more than 2 * texts_per_language examples.
    quota_rows = [
        (svm_id, label, language, max(texts_per_language // len(languages), 1))
        for svm_id, class_pair in enumerate(_iter_class_pairs(family_groups))
        for label, languages in zip((1, -1), class_pair)
        for language in languages
    ]
    if not quota_rows:
        return LanguageModel(family_groups, np.zeros((_NUM_FEATURES, 0), np.float32))
    quotas = labelled.sparkSession.createDataFrame(
        quota_rows, "machine INT, side INT, lang STRING, quota INT"
    )
    examples = (
        _sample_per_language(hashed, counts, texts_per_language)
        .join(F.broadcast(quotas), "lang")
        .filter("place <= quota")
    )
    return LanguageModel(family_groups, _fit_svms(examples))


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Classify each full text, adding or replacing the columns ``lang_pred`` and ``score`` (0 to 1).

    The score is the family confidence times the language confidence; exact ties resolve to the first label. Texts
    that are null, empty or have no letters get ``und`` with score 0, as do all texts if the model has no languages.
    Rows are scored independently, so duplicates get the same prediction. Empty input returns no rows.
    """
    spark = docs.sparkSession
    broadcast_model = spark.sparkContext.broadcast(tuple(model))

    @F.arrow_udf("lang_pred STRING, score DOUBLE")
    def predict_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        local_model = LanguageModel(*broadcast_model.value)
        vectorizer = _NgramVectorizer()
        for texts in batches:
            chunks = (
                texts[start : start + _TEXT_BATCH_SIZE]
                for start in range(0, len(texts), _TEXT_BATCH_SIZE)
            )
            yield pa.concat_arrays(
                [_predict(local_model, vectorizer.profiles(chunk)) for chunk in chunks]
            )

    limit_arrow_batches(spark)
    return with_struct_fields(docs, predict_batches(text_col))


def has_letter(text_col: str) -> Column:
    """Return whether the text contains a letter in any script, or null for null input."""
    return F.col(text_col).rlike(r"\p{L}")


def run_identify_languages(
    spark: SparkSession, data_dir: str, texts_per_language: int = 1000
) -> DataFrame:
    """Train on the corpus's own labels and predict the language of every document.

    A quarter of the documents are flagged ``held_out`` and excluded from training for an unbiased accuracy estimate.
    """
    held_out = F.expr("crc32(string(doc_id)) % 4 <=> 2")
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", held_out.alias("held_out"), "text", "lang"
    )
    model = fit_language_model(docs.filter("NOT held_out"), texts_per_language)
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


class _NgramVectorizer:
    """Encodes texts as the square roots of their hashed character bigram and trigram frequencies, plus a bias of 1.

    Each run of non-letters is collapsed to one space. A text without letters maps to the zero vector.
    """

    def __init__(self):
        code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
        self._letters = np.where(
            np.char.isalpha(code_points.view("U1")), code_points, _SPACE
        )

    def profiles(self, texts: pa.Array | pa.ChunkedArray) -> np.ndarray:
        features = np.zeros((len(texts), _NUM_FEATURES), np.float32)
        for vector, text in zip(features, texts):
            ngrams = self._hash_grams(text.as_py() or "")
            if len(ngrams):
                vector[:-1] = np.bincount(ngrams, minlength=_NUM_FEATURES - 1) / len(
                    ngrams
                )
                vector[-1] = 1
        return np.sqrt(features, out=features)

    def _hash_grams(self, text: str) -> np.ndarray:
        chars = self._letters.take(
            np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
        )
        is_letter = chars != _SPACE
        chars = chars[np.concatenate([[True], is_letter[1:] | is_letter[:-1]])]
        bigrams = (chars[:-1] * _HASH_MULTIPLIER + chars[1:]) * _HASH_MULTIPLIER
        trigrams = (bigrams[:-1] + chars[2:]) * _HASH_MULTIPLIER
        return np.concatenate([bigrams, trigrams]) >> (32 - _BUCKET_BITS)


def _sample_per_language(
    hashed: DataFrame, counts: Mapping[str, int], sample_size: int
) -> DataFrame:
    """Sample the distinct texts with the lowest ``draw`` in each language, adding their rank as ``place``.

    A pre-filter keeps about twice the required rows, so the shuffle stays small even for very large languages.
    """
    fractions = [
        (2 * sample_size + _OVERSAMPLE_MARGIN) / count for count in counts.values()
    ]
    is_sampled = (
        F.col("draw")
        < F.map_from_arrays(F.lit(list(counts)), F.lit(fractions))[F.col("lang")]
    )
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    return hashed.filter(is_sampled).distinct().withColumn("place", rank)


def _group_by_family(
    languages: list[str], families: Mapping[str, str]
) -> tuple[tuple[str, ...], ...]:
    family_by_code = {
        code: family for family, codes in families.items() for code in codes.split()
    }
    members = defaultdict(list)
    for language in languages:
        members[family_by_code.get(language, language)].append(language)
    return tuple(map(tuple, members.values()))


def _iter_class_pairs(
    families: tuple[tuple[str, ...], ...],
) -> Iterator[tuple[tuple[str, ...], tuple[str, ...]]]:
    """Yield the languages in the positive and negative class of each SVM."""
    yield from combinations(families, 2)
    for family in families:
        yield from combinations(((language,) for language in family), 2)


def _fit_svms(examples: DataFrame) -> np.ndarray:
    def fit(group: pa.Table) -> pa.Table:
        ordered = group.sort_by([("draw", "ascending"), ("side", "ascending")])
        weights = fit_svm(
            _NgramVectorizer().profiles(ordered["text"]), ordered["side"].to_numpy()
        )
        return pa.table(
            {"machine": group["machine"][:1], "weights": [weights.tobytes()]}
        )

    fitted = (
        examples.groupBy("machine")
        .applyInArrow(fit, "machine INT, weights BINARY")
        .collect()
    )
    return np.column_stack(
        [np.frombuffer(weights, np.float32) for _, weights in sorted(fitted)]
    )


def _predict(model: LanguageModel, features: np.ndarray) -> pa.Array:
    labels = np.full(len(features), UNDETERMINED, object)
    scores = np.zeros(len(features))
    if model.families:
        svm_counts = [
            size * (size - 1) // 2
            for size in map(len, (model.families, *model.families))
        ]
        margins = features.astype(np.float64) @ model.weights
        inter_family_margins, *intra_family_margins = np.split(
            margins, np.cumsum(svm_counts)[:-1], axis=1
        )
        family_ids, family_scores = one_versus_one(
            inter_family_margins, len(model.families)
        )
        for family_id, (family, language_margins) in enumerate(
            zip(model.families, intra_family_margins)
        ):
            mask = (family_ids == family_id) & (features[:, -1] > 0)
            language_ids, language_scores = one_versus_one(
                language_margins[mask], len(family)
            )
            labels[mask], scores[mask] = (
                np.array(family, object)[language_ids],
                family_scores[mask] * language_scores,
            )
    # Round the scores because floating-point error in the matrix product depends on the row's position in its batch.
    return pa.StructArray.from_arrays(
        [pa.array(labels, pa.string()), scores.round(6)], ["lang_pred", "score"]
    )
