"""Exact deduplication as a stream with keyed state on disk.

Documents arrive as a stream of digests.  For each digest, a RocksDB state store keeps, without
expiry, how often it came and the smallest document id of the first delivery that held it, with its
place (file and row).  Given a lasting folder for its state, a later delivery is matched against
every text that ever came.  Digests that came more than once are then checked on their full bytes.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snowpaw.session import scratch_path

STATE_MB = 200  # for all stores of an executor
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def normalised(text: Column) -> Column:
    """The text with every run of white space replaced by one space; null becomes empty.

    Single spaces are already right, so the pattern only meets the other runs.
    """
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+", " ")


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


PLACE = {"__file": "_metadata.file_path", "__row": "_metadata.row_index"}


OWN = ("delivery", "doc", "file", "row")


def _stored(docs: DataFrame, state: str | None) -> DataFrame:
    """The rows with their place (file and row), written to the shared folder first if they don't
    come straight from files.  Places that a lasting state keeps must be those of given files."""
    place = [F.col(source).alias(name) for name, source in PLACE.items()]
    try:
        return docs.select("*", *place)
    except AnalysisException as error:
        if state is not None:
            raise ValueError("documents for a lasting state must come straight from files") from error
        path = scratch_path(docs.sparkSession, "dedup-texts")
        docs.write.parquet(path)
        return docs.sparkSession.read.parquet(path).select("*", *place)


def stream_state(folder: str, schema, spark, files_per_batch: int = 1000) -> DataFrame:
    """Feed new files of ``folder``/arrivals through the keyed state; return (digest, keep, copies).

    ``keep`` is the first arrival by delivery and id, as (delivery, doc, file, row).  Each
    micro-batch adds the entries that it changed to ``folder``/changes.  A batch that runs again
    after a failure adds the same entries again, which changes no minimum and no maximum.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions"))
    session.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    # Many small stores must not each reserve space for logs, and share one bound on their memory.
    session.conf.set("spark.sql.streaming.stateStore.rocksdb.allowFAllocate", "false")
    session.conf.set("spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage", "true")
    session.conf.set("spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB", STATE_MB)
    (
        session.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(f"{folder}/arrivals/*")
        .groupBy("digest")
        .agg(F.min(F.struct(*OWN)).alias("keep"), F.count(F.lit(1)).alias("copies"))
        .writeStream.outputMode("update")
        .foreachBatch(lambda changed, n: changed.write.mode("append").parquet(f"{folder}/changes"))
        .option("checkpointLocation", f"{folder}/stream")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    kind = "digest string, keep struct<delivery: bigint, doc: {}, file: string, row: bigint>, copies bigint".format(
        schema["doc"].dataType.simpleString())
    # A digest that several batches changed has its last entry where the count is highest.
    return spark.read.schema(kind).parquet(f"{folder}/changes").groupBy("digest").agg(
        F.min("keep").alias("keep"), F.max("copies").alias("copies"))


def _earlier(folder: str, delivery: int, hits: DataFrame, text_col: str) -> DataFrame | None:
    """Rows of earlier deliveries whose digest is among ``hits``, with their texts.

    The driver lists the files that hold them, as it does for any scan.
    """
    spark = hits.sparkSession
    rows = spark.read.parquet(f"{folder}/arrivals/*").where(F.col("delivery") < delivery).join(hits, "digest", "left_semi").checkpoint()
    files = [unquote(r.file) for r in rows.select("file").distinct().collect()]
    if not files:
        return None
    texts = spark.read.parquet(*files).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"), F.col(text_col).alias("text"))
    return rows.join(texts, ["file", "row"]).select(*OWN, "text")


def _found(stored: DataFrame, id_col: str, text_col: str, digest, files_per_batch: int, folder: str | None, delivery: int) -> DataFrame:
    """(own, keep, copies, digest) for every row; own and keep are (delivery, doc, file, row)."""
    spark = stored.sparkSession
    rows = stored.select(
        F.lit(delivery).cast("long").alias("delivery"), F.col(id_col).alias("doc"), F.col("__file").alias("file"),
        F.col("__row").alias("row"), F.col(text_col).alias("text"))
    text = normalised(F.col("text"))
    lasting = folder is not None
    folder = folder or scratch_path(spark, "dedup")
    path = f"{folder}/arrivals/{delivery}"
    try:
        arrivals = spark.read.parquet(path)  # a call that is repeated finds its arrivals there
    except AnalysisException:
        rows.select(*OWN, digest(text).alias("digest")).write.mode("append").parquet(path)
        arrivals = spark.read.parquet(path)
    state = stream_state(folder, arrivals.schema, spark, files_per_batch)
    if lasting:
        state = state.join(arrivals, "digest", "left_semi")
    state = state.checkpoint()

    # Full bytes of everything that hit the state.  The list of places is all that is needed to
    # fetch them, and small enough to go to the texts unless there are many millions of copies.
    # Equal texts meet in the map tasks already.
    path = scratch_path(spark, "dedup-hits")
    arrivals.join(state.where("copies > 1").select("digest"), "digest").select("file", "row").write.parquet(path)
    hits = rows.join(spark.read.parquet(path), ["file", "row"]).select(
        *OWN, text.alias("text"), digest(text).alias("digest"))
    earlier = _earlier(folder, delivery, state.where("copies > 1"), text_col) if lasting else None
    if earlier is not None:
        hits = hits.unionByName(earlier.select(*OWN, text.alias("text"), digest(text).alias("digest")))
    texts = hits.groupBy("digest", "text").agg(F.count(F.lit(1)).alias("copies"))
    clashes = texts.groupBy("digest").count().where("count > 1").select("digest").checkpoint()

    own = F.struct(*OWN)
    found = arrivals.join(state, "digest").select(own.alias("own"), "keep", "copies", "digest")
    if clashes.isEmpty():
        return found
    split = hits.join(clashes, "digest")
    texts = split.groupBy("digest", "text").agg(F.min(own).alias("keep"), F.count(F.lit(1)).alias("copies"))
    split = split.where(F.col("delivery") == delivery).join(texts, ["digest", "text"]).select(own.alias("own"), "keep", "copies", "digest")
    return found.join(clashes, "digest", "left_anti").select(*split.columns).unionByName(split)


def _stays() -> Column:
    """Whether a row is the one that stays; a file may come in several deliveries."""
    return (
        (F.col("own.delivery") == F.col("keep.delivery")) & (F.col("own.file") == F.col("keep.file"))
        & (F.col("own.row") == F.col("keep.row")))


def exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", digest=sha256, files_per_batch: int = 1000,
    state: str | None = None, delivery: int = 0,
) -> DataFrame:
    """Per row of ``docs``: id, keep_id, group_size, kept and text_sha256.

    Texts are equal when they are the same after each run of white space became one space; null
    counts as empty.  Of equal texts, the row with the smallest id stays; of rows that repeat this
    id as well, the first by file and row.  A null id counts as smallest.  Should two different
    texts share a digest, they are told apart by their bytes.  Other columns are ignored.

    ``state`` names a shared folder that lasts: texts are then also matched against those of all
    earlier deliveries, whose rows stay, and group_size counts them too.  Deliveries are numbered
    upwards in the order in which they come; a call repeated under its number counts nothing twice.
    Their files must stay where they are, as full texts are read from there.
    """
    found = _found(_stored(docs, state), id_col, text_col, digest, files_per_batch, state, delivery)
    return found.select(
        F.col("own.doc").alias(id_col), F.col("keep.doc").alias("keep_id"), F.col("copies").alias("group_size"),
        _stays().alias("kept"), F.col("digest").alias("text_sha256"))


def drop_exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", files_per_batch: int = 1000,
    state: str | None = None, delivery: int = 0,
) -> DataFrame:
    """The rows of ``docs`` that :func:`exact_duplicates` keeps, with all their columns."""
    stored = _stored(docs, state)
    gone = _found(stored, id_col, text_col, sha256, files_per_batch, state, delivery).where(~_stays())
    path = scratch_path(docs.sparkSession, "dedup-gone")
    gone.select(F.col("own.file").alias("__file"), F.col("own.row").alias("__row")).write.parquet(path)
    gone = docs.sparkSession.read.parquet(path)  # files tell Spark its size, and so how to join it
    return stored.join(gone, ["__file", "__row"], "left_anti").select(*docs.columns)
