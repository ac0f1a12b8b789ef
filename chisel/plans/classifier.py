"""A classifier that tells a document's category from the selected terms it holds.

The terms are those of the merged dictionary of the training documents, and the model is
a regularised multinomial regression on which of them occur. It is saved as a pipeline
that takes term sets, so later documents need nothing but the saved folder and the
stopwords.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, IndexToString, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chisel.operators.report import merged_dictionary
from chisel.operators.terms import Stopwords, document_term_sets
from chisel.plans.pipeline import TOP_K, top_terms_of_documents

ITERATIONS = 40
REGULARISATION = 0.001


def train(documents: DataFrame, stopwords: Stopwords, path: str, k: int = TOP_K) -> PipelineModel | None:
    """Learn from ``(line_id, category, text)`` documents and save the model to a new folder.

    Returns the model as loaded from there, or None, with nothing saved, if there are no
    documents. The dictionary has at most k terms per category and comes to the driver,
    where the model's weights are as well.
    """
    if documents.isEmpty():
        return None
    terms = sorted(row["term"] for row in merged_dictionary(top_terms_of_documents(documents, stopwords, k)).collect())
    sets = document_term_sets(documents, stopwords)
    # No document holds the empty term; it stands in where no term can be scored.
    vectors = CountVectorizerModel.from_vocabulary(terms or [""], "terms", "features", binary=True)
    labels = StringIndexer(inputCol="category", outputCol="label", stringOrderType="alphabetAsc").fit(sets)
    examples = labels.transform(vectors.transform(sets)).select("features", "label")
    # Training passes over the examples many times: they are kept, and on disk if they do not fit.
    examples = examples.persist()
    regression = LogisticRegression(maxIter=ITERATIONS, regParam=REGULARISATION, family="multinomial",
                                    standardization=False).fit(examples)
    examples.unpersist()
    names = IndexToString(inputCol="prediction", outputCol="predicted", labels=labels.labels)
    PipelineModel([vectors, regression, names]).write().save(path)
    return PipelineModel.load(path)


def predict(model: PipelineModel, documents: DataFrame, stopwords: Stopwords) -> DataFrame:
    """``(line_id, category, predicted)`` of each ``(line_id, category, text)`` document."""
    return model.transform(document_term_sets(documents, stopwords)).select("line_id", "category", "predicted")


def accuracy(predictions: DataFrame) -> DataFrame:
    """``(category, documents, correct, share)`` per known category, and overall with a null category."""
    right = F.count_if(F.col("predicted") == F.col("category"))
    return (predictions.where("category is not null").rollup("category")
            .agg(F.count("*").alias("documents"), right.alias("correct"), (right / F.count("*")).alias("share")))
