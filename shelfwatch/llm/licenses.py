"""License detection with a paragraph classifier and template matching.

A multinomial logistic regression over binary hashed unigram and bigram features assigns each paragraph a license
family or ``unknown``. The softmax temperature and the ``unknown`` intercept are calibrated on held-out notices.
A prediction is confirmed only if the paragraph also contains most of one of that family's templates: a sentence
from its standard text, or a grant that names it. The document is labelled with the family that has the most
confirmed shingles, so a license that merely cites another is not misclassified.

The model is embedded in the query plan as literals, so scoring requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwatch.functions.arrays import nested_literal, let, index_range
from shelfwatch.functions.text import ColumnOrName, null_to_empty, remove
from shelfwatch.llm import license_texts
from shelfwatch.llm.expressions import total, sliding_ngrams
from shelfwatch.llm.license_texts import RIGHTS_RESERVED_NOTICE, UNKNOWN
from shelfwatch.llm.tables import bounded_sample
from shelfwatch.operators.barrier import with_computed_columns
from shelfwatch.scratch import materialize

# Size of the n-gram hash space. Bounds the model size regardless of the training vocabulary.
N_FEATURES = 1 << 20
SHINGLE_WORDS = 4

# A paragraph ends at a blank line, or at a line break after the end of a sentence. Wrapped lines stay together.
_PARAGRAPH_END = r"[.!?\n][ \t\r]*+\n"
_LEGAL_WORDS = r"(?i)licen[cs]|copyright|rights|permission|public domain|redistribut|proprietary|creative commons"
# Patterns for negated grant clauses, and for grant language under any license, known or not.
_NEGATED_GRANT = (
    r"(?:\bnot|n['’]t|\bnever|\bno\s++longer)\s++(?:(?:be|been|yet)\s++)?"
    r"(?:licensed|released|distributed|published|available|covered|governed|subject|under)\b[^.;,]*+"
)
_ANY_GRANT = r"(?i)permission\s++(?:is|to)\s|hereby\s++grant|licen[cs]ed\s++under|everyone\s++is\s++permitted"
# A text with at least this many self-references is treated as a full license text. In such a text, a named grant
# is only a citation, so confirming a family requires about a sentence of matching shingles.
_SELF_REFERENCE = r"(?i)\bthis\s++(?:licen[cs]e|agreement)\b"
_SELF_REFERENCES = 10
_SENTENCE_SHINGLES = 8
_VARIANTS = 4
_HELD_OUT_MODULUS = 5
_TEMPERATURES = [0.5, 0.7, 1.0, 1.4, 2.0, 3.0]
_UNKNOWN_OFFSETS = [-2.0, -1.0, -0.5, 0.0, 0.5, 1.0, 2.0, 4.0]


def split_paragraphs(text: ColumnOrName) -> Column:
    """Split text into paragraphs. Null text yields one empty paragraph."""
    return F.split(null_to_empty(text), _PARAGRAPH_END)


def _normalize_license_text(text: ColumnOrName) -> Column:
    return F.replace(F.lower(text), F.lit("licenc"), F.lit("licens"))


def _extract_features(text: ColumnOrName) -> Column:
    """Return hashed unigram and bigram feature IDs, after lowercasing and normalizing "licence" to "license"."""

    def hash_ngrams(words: Column) -> Column:
        def to_feature_id(ngram: Column) -> Column:
            return (F.crc32(ngram) % N_FEATURES).cast("int")

        return F.transform(
            F.concat(words, sliding_ngrams(words, 2, F.size(words) - 1)), to_feature_id
        )

    return let(
        F.regexp_extract_all(_normalize_license_text(text), F.lit(r"[\p{L}\p{N}]+"), 0),
        hash_ngrams,
    )


def _softmax_probability(
    logits: Column, logit: Column, temperature: Column | float = 1.0
) -> Column:
    """Return the softmax probability of ``logit`` among ``logits``."""
    return 1 / total(
        F.transform(logits, lambda other: F.exp((other - logit) / temperature)),
        "double",
    )


def standard_notices(spark: SparkSession) -> DataFrame:
    """Return the built-in ``(family, text, held_out)`` examples."""
    notices = nested_literal(
        license_texts.labelled_notices(),
        "array<struct<family:string, text:string, held_out:boolean>>",
    )
    return spark.range(1).select(F.inline(notices))


def _is_held_out(features: Column) -> Column:
    return F.pmod(F.xxhash64(features), F.lit(_HELD_OUT_MODULUS)) == 0


def _sample_background(docs: DataFrame, limit: int) -> DataFrame:
    """Sample paragraphs without legal terms and return their ``context`` features, numbered within each split."""
    texts = bounded_sample(docs.select("text"), "text", limit)
    non_legal = texts.select(F.explode(split_paragraphs("text")).alias("text")).where(
        ~F.col("text").rlike(_LEGAL_WORDS)
    )
    contexts = non_legal.select(
        F.array_distinct(_extract_features("text")).alias("context")
    ).distinct()
    sample = contexts.orderBy(F.hash("context"), "context").limit(limit)
    context_index = (
        F.row_number().over(Window.partitionBy("held_out").orderBy("context")) - 1
    )
    return sample.withColumn("held_out", _is_held_out(F.col("context"))).withColumn(
        "partner", context_index
    )


def _build_training_examples(
    notices: DataFrame, docs: DataFrame, max_background: int
) -> DataFrame:
    """Build ``family, numbers, held_out`` examples from augmented notices and background text labelled unknown.

    Each notice appears with and without feature dropout, and with and without background context. All variants
    and their context stay within the notice's split (training or held-out) to prevent leakage.
    """
    background = materialize(_sample_background(docs, max_background))
    variants = notices.withColumn("variant", F.explode(index_range(F.lit(_VARIANTS))))
    variants = variants.join(background.groupBy("held_out").count(), "held_out", "left")
    variant_hash = F.xxhash64("notice_no", "variant")
    context_index = F.when(F.col("variant") % 2 == 1, F.pmod(variant_hash, "count"))
    retained_features = F.filter(
        "numbers",
        lambda feature_id: (F.col("variant") < 2)
        | (F.pmod(F.hash(feature_id, variant_hash), F.lit(4)) > 0),
    )
    with_context = variants.withColumn("partner", context_index).join(
        background, ["held_out", "partner"], "left"
    )
    positives = with_context.select(
        "family",
        F.concat(retained_features, F.coalesce("context", F.array())).alias("numbers"),
        "held_out",
    )
    return positives.union(background.select(F.lit(UNKNOWN), "context", "held_out"))


@dataclass(frozen=True)
class LicenseModel:
    """Linear classifier with an intercept per family (``unknown`` first) and weights for features seen in notices."""

    families: Sequence[str]
    intercepts: Sequence[float]
    weights: Mapping[int, Sequence[float]]
    temperature: float = 1.0

    @classmethod
    def fit(
        cls,
        notices: DataFrame,
        docs: DataFrame,
        max_notices: int = 20_000,
        max_background: int = 2_000,
    ) -> LicenseModel:
        """Train on up to ``max_notices`` labelled ``(family, text)`` rows and ``max_background`` corpus paragraphs.

        Notices marked ``held_out`` are used only for calibration. If that column is missing, about one in five
        distinct texts is held out, along with its duplicates. Notices with null values are ignored. If no notice
        has a known family, the model always predicts unknown.
        """
        held_out = (
            F.col("held_out")
            if "held_out" in notices.columns
            else _is_held_out(_extract_features("text"))
        )
        notices = notices.select(
            "family", "text", held_out.cast("boolean").alias("held_out")
        ).dropna()
        notice_no = F.row_number().over(Window.orderBy("family", "text"))
        notices = bounded_sample(notices, "text", max_notices)
        notices = materialize(
            notices.withColumns(
                {"notice_no": notice_no, "numbers": _extract_features("text")}
            )
        )
        families = [
            UNKNOWN,
            *sorted(
                {row.family for row in notices.select("family").distinct().collect()}
                - {UNKNOWN}
            ),
        ]
        training_features = (
            notices.where("NOT held_out").select(F.explode("numbers")).distinct()
        )
        vocabulary = sorted(feature_id for (feature_id,) in training_features.collect())
        if len(families) == 1 or not vocabulary:
            return cls([UNKNOWN], [0.0], {})

        label = (
            (F.array_position(F.lit(families), F.col("family")) - 1)
            .cast("int")
            .alias("label")
        )
        examples = materialize(
            _build_training_examples(notices, docs, max_background).select(
                "numbers", label, "held_out"
            )
        )
        vectorizer = CountVectorizerModel.from_vocabulary(
            list(map(str, vocabulary)), "numbers", "features", binary=True
        )
        # Set the class count explicitly so that classes without training examples are not dropped.
        label_metadata = {"ml_attr": {"type": "nominal", "num_vals": len(families)}}
        training = examples.where("NOT held_out").selectExpr(
            "CAST(numbers AS array<string>)", "double(label)"
        )
        estimator = LogisticRegression(
            family="multinomial", regParam=1e-4, maxIter=40, standardization=False
        )
        fitted = estimator.fit(
            vectorizer.transform(training.withMetadata("label", label_metadata))
        )
        # Round to three decimals to mask floating-point noise from the order of gradient aggregation.
        weights = dict(
            zip(vocabulary, fitted.coefficientMatrix.toArray().T.round(3).tolist())
        )
        model = cls(
            families, fitted.interceptVector.toArray().round(3).tolist(), weights
        )
        return model._calibrated(examples.where("held_out"))

    def _calibrated(self, held_out: DataFrame) -> LicenseModel:
        """Return a copy with the temperature and ``unknown`` intercept offset that minimize held-out log loss."""
        trials = held_out.select(
            "label", self._logits(F.col("numbers")).alias("logits")
        )
        trials = trials.withColumn("offset", F.explode(F.lit(_UNKNOWN_OFFSETS)))
        shifted = F.transform(
            "logits",
            lambda logit, i: logit + F.when(i == 0, F.col("offset")).otherwise(0),
        )
        trials = trials.withColumn("logits", shifted).withColumn(
            "temperature", F.explode(F.lit(_TEMPERATURES))
        )
        loss = -F.log(
            _softmax_probability(
                F.col("logits"), F.get("logits", "label"), F.col("temperature")
            )
            + 1e-12
        )
        losses = trials.groupBy("temperature", "offset").agg(
            F.round(F.sum(loss), 6).alias("loss")
        )
        _, temperature, offset = min(
            losses.select("loss", "temperature", "offset").collect(),
            default=(0, 1.0, 0.0),
        )
        return replace(
            self,
            intercepts=[self.intercepts[0] + offset, *self.intercepts[1:]],
            temperature=temperature,
        )

    def _logits(self, feature_ids: Column) -> Column:
        # Spark map lookups are linear scans, so store the weights in a hash table: an array of small buckets.
        buckets = [[] for _ in range(8 * len(self.weights) + 1)]
        for feature_id, weights in self.weights.items():
            buckets[feature_id % len(buckets)].append(
                {"number": feature_id, "weights": weights}
            )
        table_schema = "array<array<struct<number: int, weights: array<double>>>>"

        def compute_logits(table: Column) -> Column:
            def add_weights(logits: Column, feature_id: Column) -> Column:
                weights = F.map_from_entries(table[feature_id % len(buckets)])[
                    feature_id
                ]
                return F.zip_with(logits, weights, lambda logit, weight: logit + weight)

            known_features = F.filter(
                feature_ids,
                lambda feature_id: F.array_contains(
                    table[feature_id % len(buckets)]["number"], feature_id
                ),
            )
            return F.aggregate(
                F.array_distinct(known_features),
                nested_literal(self.intercepts, "array<double>"),
                add_weights,
            )

        return let(
            nested_literal([bucket or None for bucket in buckets], table_schema),
            compute_logits,
        )

    def classify(self, paragraph: ColumnOrName) -> Column:
        """Return the predicted ``family`` and ``probability`` as a struct. Ties go to ``unknown``, then by name."""

        def predict(logits: Column) -> Column:
            def build_prediction(max_logit: Column) -> Column:
                family = F.element_at(
                    F.lit(list(self.families)),
                    F.array_position(logits, max_logit).cast("int"),
                )
                return F.struct(
                    family.alias("family"),
                    _softmax_probability(logits, max_logit, self.temperature).alias(
                        "probability"
                    ),
                )

            return let(F.array_max(logits), build_prediction)

        return let(self._logits(_extract_features(paragraph)), predict)


def _template_tokens(text: Column) -> Column:
    """Tokenize text into words and colons for template matching, dropping articles and negated grant clauses."""
    tokens = F.regexp_extract_all(
        remove(_normalize_license_text(text), _NEGATED_GRANT),
        F.lit(r"[\p{L}\p{N}]+|(?<=license|identifier):"),
        0,
    )
    return F.filter(tokens, lambda token: ~token.isin("a", "an", "the"))


def _shingles(text: Column) -> Column:
    """Return the distinct shingles of ``SHINGLE_WORDS`` tokens. Shorter text yields a single shingle."""

    def build_ngrams(words: Column) -> Column:
        return sliding_ngrams(
            words,
            SHINGLE_WORDS,
            F.greatest(F.size(words) - SHINGLE_WORDS + 1, F.lit(1)),
        )

    return F.array_distinct(let(_template_tokens(text), build_ngrams))


def _shingled_templates(
    spark: SparkSession, templates: Mapping[str, Sequence[str]]
) -> Column:
    """Precompute each family's template shingles in Spark, using the same tokenization as for paragraphs."""
    template_map = nested_literal(templates, "map<string, array<string>>")
    shingled = spark.range(1).select(
        F.transform_values(template_map, lambda _, texts: F.transform(texts, _shingles))
    )
    return nested_literal(shingled.first()[0], "map<string, array<array<string>>>")


def _template_overlap(paragraph: Column, templates: Column) -> Column:
    """For each template, return the shingles found in the paragraph (``held``) and the fraction found (``share``)."""

    def match_templates(padded_text: Column) -> Column:
        def match_template(shingles: Column) -> Column:
            matched_shingles = F.filter(
                shingles,
                lambda shingle: F.contains(
                    padded_text, F.concat(F.lit(" "), shingle, F.lit(" "))
                ),
            )
            return let(
                matched_shingles,
                lambda matches: F.struct(
                    matches.alias("held"),
                    (F.size(matches) / F.size(shingles)).alias("share"),
                ),
            )

        return F.transform(F.coalesce(templates, F.array()), match_template)

    return let(
        F.concat_ws(" ", F.lit(""), _template_tokens(paragraph), F.lit("")),
        match_templates,
    )


def _ranked_families() -> Column:
    """Return the confirmed families as structs that sort by most matched shingles, then by first appearance."""
    confirmed = F.filter("findings", lambda finding: finding["confirmed"])

    def score_family(family: Column, index: Column) -> Column:
        family_findings = F.filter(
            confirmed, lambda finding: finding["family"] == family
        )
        matched_shingles = F.array_except(
            F.flatten(family_findings["wording"]),
            F.array(F.lit(RIGHTS_RESERVED_NOTICE.lower())),
        )
        return F.struct(
            (-F.size(matched_shingles)).alias("rank"),
            index.alias("nth"),
            family.alias("family"),
        )

    def filter_applicable(scores: Column) -> Column:
        is_license_text = (
            F.regexp_count("text", F.lit(_SELF_REFERENCE)) >= _SELF_REFERENCES
        )
        has_no_grant = (F.size(scores) == 1) & ~F.col("text").rlike(_ANY_GRANT)
        min_shingles = (
            F.when(is_license_text, _SENTENCE_SHINGLES)
            .when(has_no_grant, 0)
            .otherwise(1)
        )
        return F.filter(scores, lambda score: -score["rank"] >= min_shingles)

    return let(
        F.transform(F.array_distinct(confirmed["family"]), score_family),
        filter_applicable,
    )


def scan_licenses(
    docs: DataFrame,
    model: LicenseModel,
    templates: Mapping[str, Sequence[str]] | None = None,
    min_probability: float = 0.5,
    min_similarity: float = 0.8,
) -> DataFrame:
    """Scan the full text of each ``(doc_id, text)`` row and return ``doc_id, license, families, findings``.

    ``findings`` lists the paragraphs classified as a known family, each with a zero-based ``paragraph_no``,
    ``family``, ``probability``, ``similarity`` and a ``confirmed`` flag. ``families`` lists the confirmed families,
    sorted by name. "All rights reserved" counts only if the text contains no grant, and a citation within one
    license's text does not confirm another license. ``license`` is the family with the most matched template
    shingles (the earliest on a tie), or ``unknown`` if there is none, as for null or empty text.

    Duplicate rows are preserved. Other columns are ignored regardless of name. Empty input yields empty output.
    """
    template_shingles = _shingled_templates(
        docs.sparkSession, license_texts.templates() if templates is None else templates
    )

    def classify_paragraph(text: Column, index: Column) -> Column:
        return F.struct(
            index.alias("number"),
            text.alias("text"),
            model.classify(text).alias("guess"),
        )

    def verify_prediction(paragraph: Column) -> Column:
        family = paragraph["guess"]["family"]
        probability = F.round(paragraph["guess"]["probability"], 4)

        def build_finding(overlaps: Column) -> Column:
            similarity = F.zeroifnull(F.array_max(overlaps["share"]))
            return F.struct(
                paragraph["number"].alias("paragraph_no"),
                family.alias("family"),
                probability.alias("probability"),
                similarity.alias("similarity"),
                (
                    (probability >= min_probability) & (similarity >= min_similarity)
                ).alias("confirmed"),
                F.flatten(
                    F.filter(
                        overlaps, lambda overlap: overlap["share"] >= min_similarity
                    )["held"]
                ).alias("wording"),
            )

        return let(
            _template_overlap(paragraph["text"], template_shingles[family]),
            build_finding,
        )

    candidates = F.filter(
        F.transform(split_paragraphs("text"), classify_paragraph),
        lambda paragraph: paragraph["guess"]["family"] != UNKNOWN,
    )
    scanned = with_computed_columns(
        docs.select("doc_id", "text"),
        {"findings": F.transform(candidates, verify_prediction)},
    )
    return scanned.withColumn("weighed", _ranked_families()).select(
        "doc_id",
        F.coalesce(F.array_min("weighed")["family"], F.lit(UNKNOWN)).alias("license"),
        F.sort_array("weighed.family").alias("families"),
        F.transform("findings", lambda finding: finding.dropFields("wording")).alias(
            "findings"
        ),
    )
