"""Pipeline from raw documents to training sequences: quality filter, two dedup passes, packing.

Each stage is a function of `(spark, docs, sf_dir)`. All but the last preserve the schema of `docs`.
See each stage's operator in `reelmeter.llm` for how it handles edge cases.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmeter.llm import queries
from reelmeter.llm.near_duplicates import drop_near_duplicates
from reelmeter.llm.quality import filter_by_quality
from reelmeter.llm.substrings import deduplicate_passages
from reelmeter.queries.inputs import build_load_name
from reelmeter.sources.folders import Folder, new_scratch_path
from reelmeter.sources.tables import table_path


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass every quality rule. Null and empty texts fail as too short."""
    return filter_by_quality(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, with the lowest `doc_id`, from each group of exact or near duplicates."""
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE)


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that occur in earlier documents, keeping documents that end up empty.

    If there is an `n_chars` column, it is updated to the length of the remaining text.
    """
    deduped_df = deduplicate_passages(docs, queries.PASSAGE_WORDS)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk with its sequence position. Null or empty text yields only EOS."""
    return queries.packing_layout(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("near_dedup", near_dedup),
    ("substring_dedup", substring_dedup),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in a data folder and return the final stage's output.

    Each stage is written as Parquet to `output/<stage>` and read back by the next, so executor loss
    doesn't recompute earlier stages. `output` defaults to a new path in `spark.checkpoint.dir`.

    An interrupted run resumes after its last completed stage when given the same `output`.
    Resuming raises `FileExistsError` if the source files have changed in the meantime.
    """
    folder = Folder(spark, output or new_scratch_path(spark, "corpus"))
    docs = queries.read_documents(spark, sf_dir)
    if output:
        _register_source(
            folder, build_load_name(spark, "documents", table_path(sf_dir, "documents"))
        )
    for name, stage in STAGES:
        if not (folder / name).exists():
            with folder.publishing(name) as path:
                stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet((folder / name).path)
    return docs


def _register_source(folder: Folder, source: str) -> None:
    """Record `source` as the input of `folder`; raise if it holds output from another source."""
    sources = folder / "source"
    is_used = sources.names() or any((folder / name).exists() for name, _ in STAGES)
    if is_used and sources.names() != [source]:
        raise FileExistsError(f"{folder.path} holds the stages of other documents")
    (sources / source).create()
