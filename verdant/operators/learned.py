"""A learned evergreen classifier over page text and features (Spark ML).

The page text (title and body of the boilerplate) is tokenised into
lower-case words, hashed into a fixed-size term-frequency vector and
re-weighted by inverse document frequency; the category indicators and
the standardised numeric features are appended, and a regularised
logistic regression is fitted with Spark ML's distributed L-BFGS.  Every
stage is a Spark ML transformer or estimator, so fitting and scoring run
on the executors, and the hashed vocabulary keeps the model size fixed
however many distinct words the pages hold.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IDF, RegexTokenizer, StopWordsRemover, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdant.session import fresh_folder

# Size of the hashed word space; collisions only merge rare words.
TEXT_FEATURES = 1 << 16
MIN_DOC_FREQ = 2
REG_PARAM = 0.02
MAX_ITER = 25


def page_text(boilerplate: str = "boilerplate") -> F.Column:
    """Title and body of the boilerplate as one lower-case string (the raw value when not JSON)."""
    b = F.col(boilerplate)
    title = F.get_json_object(b, "$.title")
    body = F.get_json_object(b, "$.body")
    joined = F.concat_ws(" ", title, body)
    return F.lower(F.when(title.isNull() & body.isNull(), b).otherwise(joined))


def word_counts() -> PipelineModel:
    """The stages that need no fitting: from ``_text`` to the hashed word counts ``_tf``."""
    return PipelineModel(
        [
            RegexTokenizer(inputCol="_text", outputCol="_words", pattern=r"[^\p{L}\p{N}]+", minTokenLength=2),
            StopWordsRemover(inputCol="_words", outputCol="_kept"),
            HashingTF(inputCol="_kept", outputCol="_tf", numFeatures=TEXT_FEATURES),
        ]
    )


def pipeline() -> Pipeline:
    """The fitted stages, from ``_tf`` and ``_num`` to the probability."""
    return Pipeline(
        stages=[
            IDF(inputCol="_tf", outputCol="_tfidf", minDocFreq=MIN_DOC_FREQ),
            VectorAssembler(inputCols=["_tfidf", "_num"], outputCol="_x"),
            LogisticRegression(
                featuresCol="_x", labelCol="_y", regParam=REG_PARAM, elasticNetParam=0.0, maxIter=MAX_ITER
            ),
        ]
    )


def model_rows(examples: DataFrame) -> DataFrame:
    """Examples with ``_text`` and ``scaled`` as the pipeline's inputs (_y is 0 without labels)."""
    y = F.col("label").cast("double") if "label" in examples.columns else F.lit(0.0)
    return examples.withColumn("_num", array_to_vector(F.col("scaled"))).withColumn("_y", y)


def fit(train: DataFrame) -> PipelineModel:
    """Fit the text-and-features pipeline on examples with ``_text``, ``scaled`` and ``label``.

    The word counts are written once, since every fitted stage passes over the
    examples again and would otherwise split all texts into words anew.
    """
    words = word_counts()
    path = fresh_folder(train.sparkSession, "word-counts")
    words.transform(model_rows(train)).select("_tf", "_num", "_y").write.parquet(path)
    fitted = pipeline().fit(train.sparkSession.read.parquet(path))
    # A fitted regression holds its session, which tasks cannot take once it has observed metrics or streams; a loaded one does not.
    path = fresh_folder(train.sparkSession, "text-model")
    fitted.save(path)
    return PipelineModel([*words.stages, *PipelineModel.load(path).stages])


def probability(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Add ``probability``: the model's probability of evergreen (class 1)."""
    out = model.transform(model_rows(rows))
    return out.withColumn("probability", vector_to_array(F.col("probability"))[1])
