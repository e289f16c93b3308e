"""Text quality by a factorisation machine.

A text becomes one sparse vector: hashed words, weighted so that long texts
count no more than short ones, and its structure statistics and metadata as
one-hot ranges. The machine gives every feature a weight and a short vector;
pairs of features interact through the vectors' inner products, whose sum over
all pairs takes linear time as half of (square of sums - sum of squares).
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import FMClassifier
from pyspark.ml.feature import HashingTF, Normalizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .shared import bounded_sample, written

WORD_BUCKETS, STATISTIC_BUCKETS = 1 << 12, 1 << 9
FACTORS, PASSES = 4, 100
#: Labelled texts learnt from, at most (about; chosen by a hash of their id).
TRAINING_ROWS = 8_000
ACCEPT = 0.7


def _statistics(text: Column, words: Column) -> Column:
    """The text's structure as tokens like ``capitals=3``: each statistic's range."""
    length = F.greatest(F.length(text), F.lit(1))
    n = F.greatest(F.size(words), F.lit(1))

    def share(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern)) / length

    shares = {
        "capitals": share("\\p{Lu}"), "digits": share("[0-9]"), "lines": share("\\n") * 10,
        "marks": share("[!#$%&*|<>{}\\[\\]=^~]"), "stops": share("[.,;:?]") * 3,
        "distinct": F.size(F.array_distinct(words)) / n,
        "repeats": F.regexp_count(text, F.lit("(?<!\\S)(\\S{1,64}) \\1(?!\\S)")) * 2 / n,
    }
    tokens = [F.concat(F.lit(f"{name}="), F.floor(F.least(F.lit(1.0), value) * 20).cast("string"))
              for name, value in shares.items()]
    for name, value in (("words", n), ("characters", length), ("word length", length / n * 4)):
        tokens.append(F.concat(F.lit(f"{name}="), F.floor(F.log2(value.cast("double")) * 2).cast("string")))
    return F.array(*tokens)


def _features(docs: DataFrame) -> DataFrame:
    """Columns of the input plus ``features``, through feature steps that learn nothing."""
    words = F.array_remove(F.split(F.lower(F.coalesce("text", F.lit(""))), "\\s+"), "")
    text = F.coalesce("text", F.lit(""))
    steps = PipelineModel([
        HashingTF(inputCol="words", outputCol="counts", numFeatures=WORD_BUCKETS),
        Normalizer(inputCol="counts", outputCol="evened", p=2.0),
        HashingTF(inputCol="statistics", outputCol="structure", numFeatures=STATISTIC_BUCKETS, binary=True),
        VectorAssembler(inputCols=["evened", "structure"], outputCol="features"),
    ])
    return (steps.transform(docs.withColumn("words", words)
                            .withColumn("statistics", _statistics(text, F.col("words"))))
            .drop("words", "statistics", "counts", "evened", "structure"))


def train(labelled: DataFrame, rows: int = TRAINING_ROWS):
    """Fit the machine on ``(doc_id, text, quality)``; None unless both labels occur.

    Rows without a label of 0 or 1 are left out, and repeated rows count once.
    """
    clean = (labelled.where("quality IN (0, 1) AND doc_id IS NOT NULL")
             .select("doc_id", F.col("quality").cast("double").alias("label"), "text")
             .dropDuplicates(["doc_id"]))
    sample = written(_features(bounded_sample(clean, F.col("doc_id"), rows)).select("label", "features"),
                     "quality-training")
    if sample.select("label").distinct().count() < 2:
        return None
    return FMClassifier(factorSize=FACTORS, maxIter=PASSES, stepSize=0.05, regParam=1e-4,
                        initStd=0.05, seed=17).fit(sample)


def score(docs: DataFrame, model) -> DataFrame:
    """The input with a column ``score``, the likelihood of label 1, for every row.

    Only ``text`` is judged. NULL reads as empty, and an empty text gets a score
    like any other. Without a model all scores are 0.5. A column already named
    ``score`` is replaced.
    """
    docs = docs.drop("score")
    if model is None:
        return docs.withColumn("score", F.lit(0.5))
    whole = docs.select(F.struct(*docs.columns).alias("row"), "text")
    return (model.transform(_features(whole))
            .select("row.*", vector_to_array("probability")[1].alias("score")))


def held_out(doc_id: Column) -> Column:
    """True for the quarter of ids whose labels are never learnt."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def learnt_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Labelled texts outside the held-out quarter."""
    known = labels.where(~held_out(F.col("doc_id"))).select("doc_id", "quality")
    return docs.select("doc_id", "text").join(known, "doc_id")


def drop_low_quality(docs: DataFrame, labels: DataFrame, accept: float = ACCEPT) -> DataFrame:
    """The documents scored at least ``accept``, whole rows as they came; all, if nothing can be learnt."""
    model = train(learnt_labels(docs, labels))
    return docs if model is None else score(docs, model).where(F.col("score") >= accept).select(docs.columns)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The score of every text of the ``documents`` table, learnt from the ``labels`` table."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = train(learnt_labels(docs, spark.read.parquet(f"{folder}/labels.parquet")))
    return (score(docs.select("doc_id", "text"), model)
            .select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                    (F.col("score") >= ACCEPT).cast("int").alias("predicted")))
