"""Input tables for the built-in pipelines."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from foldscan.llm.decontamination import as_completions
from foldscan.llm.labelled import held_out
from foldscan.plans.tables import Tables


class CorpusTables(Tables):
    """Reader for a folder containing the ``documents``, ``labels``, ``benchmark`` and ``pages`` tables."""

    def documents(self) -> DataFrame:
        """Read the document corpus."""
        return self.read("documents")

    def training_labels(self, label_column: str) -> DataFrame:
        """Return ``doc_id`` and ``label_column`` (aliased to ``label``), excluding held-out documents."""
        return (
            self.read("labels")
            .filter(~held_out())
            .select("doc_id", col(label_column).alias("label"))
        )

    def test_items(self) -> DataFrame:
        """Read the benchmark as question-answer pairs."""
        return as_completions(self.read("benchmark"))
