"""A text sentiment classifier trained and applied with Spark ML, fully in the JVM.

The classifier is one way to supply the model that classifier scoring needs: it is fitted
on reviews that already carry a label (for example the warehouse's stored reviews) and then
labels any review table. It reads whole texts; a text of white space only gets
('neutral', 0.0).
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.labels import NEUTRAL
from reviewlens.session import work_dir


def has_text(text: Column) -> Column:
    """Whether a text is neither null, empty nor only white space."""
    return F.coalesce(text.rlike(r"(?U)\S"), F.lit(False))


def fit_text_classifier(train: DataFrame, text_column: str = "review_text", label_column: str = "sentiment_label", features: int = 1 << 16, max_iter: int = 50, reg_param: float = 0.1, path: str | None = None) -> PipelineModel:
    """Tokens → hashed term counts → IDF → multinomial logistic regression.

    The model is saved in ``path``, by default a new work folder, for later scoring.
    """
    data = train.where(F.col(label_column).isNotNull()).select(
        F.coalesce(F.col(text_column), F.lit("")).alias("_text"), F.col(label_column).alias("_label")
    )
    indexer = StringIndexer(inputCol="_label", outputCol="_y", stringOrderType="alphabetAsc").fit(data)
    data = indexer.transform(data)
    stages = [
        RegexTokenizer(inputCol="_text", outputCol="_tok", pattern="[^a-z0-9']+", toLowercase=True),
        HashingTF(inputCol="_tok", outputCol="_tf", numFeatures=features),
        IDF(inputCol="_tf", outputCol="_x"),
        LogisticRegression(featuresCol="_x", labelCol="_y", predictionCol="_pred", probabilityCol="_prob", rawPredictionCol="_raw", family="multinomial", maxIter=max_iter, regParam=reg_param),
        IndexToString(inputCol="_pred", outputCol="_pred_label", labels=indexer.labels),
    ]
    # Saved and loaded again, the model leaves its training data and session behind.
    path = path or work_dir(train.sparkSession, "text-classifier")
    Pipeline(stages=stages).fit(data).write().overwrite().save(path)
    return PipelineModel.load(path)


def classify(df: DataFrame, model: PipelineModel, text_column: str = "review_text", label_column: str = "model_label", confidence_column: str = "model_confidence") -> DataFrame:
    """Adds the predicted label and its probability; blank text is ('neutral', 0.0)."""
    with_text = df.withColumn("_text", F.coalesce(F.col(text_column), F.lit("")))
    scored = model.transform(with_text)
    blank = ~has_text(F.col("_text"))
    conf = F.array_max(vector_to_array("_prob"))
    out = scored.withColumn(label_column, F.when(blank, F.lit(NEUTRAL)).otherwise(F.col("_pred_label"))).withColumn(
        confidence_column, F.when(blank, F.lit(0.0)).otherwise(conf)
    )
    return out.drop("_text", "_tok", "_tf", "_x", "_y", "_pred", "_prob", "_raw", "_pred_label")
