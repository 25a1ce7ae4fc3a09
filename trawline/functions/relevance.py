"""BM25 (Robertson and Zaragoza, 2009), with 1 added inside the logarithm so that IDF is always positive."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from trawline.settings import BM25_B, BM25_K1

# Scores are compared at this precision so that floating-point summation order cannot change a ranking.
SCORE_SCALE = 1e6


def quantize_score(score: Column) -> Column:
    """Round a non-negative score to six decimal places and return it as a scaled integer."""
    return F.floor(score * SCORE_SCALE + 0.5)


def ranking_order(score_col: str) -> list[Column]:
    return [quantize_score(F.col(score_col)).desc(), F.asc("doc")]


def inverse_document_frequency(document_count: Column | int) -> Column:
    """Compute a term's IDF from the `df` (document frequency) column and the total document count."""
    return F.log(1 + (document_count - F.col("df") + 0.5) / (F.col("df") + 0.5))


@dataclass(frozen=True)
class ScoringParams:
    """Corpus statistics and BM25 parameters used to score postings."""

    document_count: int
    average_length: float
    k1: float = BM25_K1
    b: float = BM25_B

    def idf(self) -> Column:
        return inverse_document_frequency(self.document_count)

    def impact(self, idf: Column) -> Column:
        """Compute a posting's contribution to its document's score from the `tf` and `dl` columns."""
        tf = F.col("tf")
        relative_length = F.col("dl") / (self.average_length or 1.0)
        return (
            idf
            * (self.k1 + 1)
            * tf
            / (tf + self.k1 * (1 - self.b + self.b * relative_length))
        )
