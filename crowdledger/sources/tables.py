"""Readers for the raw exports: transcriptions, page catalog and CSV/JSON forms.

Every reader declares its schema; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from crowdledger import schemas
from crowdledger.operators.numbering import running_total
from crowdledger.session import INPUT_PARTITIONS_CONF, session_setting
from crowdledger.sources.sinks import READ_NULL_MARKER
from crowdledger.stage_tables import stored


def spread(df: DataFrame, key: str) -> DataFrame:
    """``df`` dealt over ``crowdledger.input.partitions`` tasks by ``key``; unchanged where
    that setting is missing.

    For exports of a few large row groups: cleaning is CPU-bound per row, so their scan
    would leave most cores idle. Exports of many row groups need no such shuffle.
    """
    tasks = df.sparkSession.conf.get(INPUT_PARTITIONS_CONF, None)
    return df.repartition(int(tasks), key) if tasks else df


def read_transcriptions(spark: SparkSession, path: str, spread_rows: bool = True) -> DataFrame:
    """The transcription export as stored (Parquet), with its declared text schema,
    spread over tasks as the session asks (see ``spread``)."""
    df = spark.read.schema(schemas.TRANSCRIPTIONS).parquet(path)
    return spread(df, key="seq") if spread_rows else df


def read_page_catalog_table(spark: SparkSession, path: str) -> DataFrame:
    """The page catalog listing as stored (Parquet)."""
    return spark.read.schema(schemas.PAGE_CATALOG).parquet(path)


def read_submissions(raw: DataFrame) -> DataFrame:
    """Raw export rows with every field as text; a NULL answer becomes blank.

    No trimming, case change or Unicode normalization.
    """
    return raw.select(
        "seq", "page", "row", "col", F.coalesce("ans", F.lit("")).alias("ans"), "user_id", "time"
    )


def read_submission_csv(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """A quoted submission CSV with a header, bound by position to
    ``page,row,col,ans,user_id,time``, plus a ``seq`` that keeps file order.

    ``seq`` orders rows by file path, split start and position within the split,
    so it follows file order across files and splits without a global sort.
    Rows that do not have six fields land in ``_corrupt_record``. Set
    ``multiline`` for answers with embedded newlines; that makes files unsplittable.
    """
    schema = StructType(list(schemas.SUBMISSION_CSV.fields) + [StructField("_corrupt_record", StringType())])
    df = (
        spark.read.schema(schema)
        .option("header", True)
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", "_corrupt_record")
        .option("multiLine", multiline)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        # Only an unquoted empty field is NULL; a quoted one stays a blank string.
        .option("nullValue", READ_NULL_MARKER)
        .option("emptyValue", "")
        .csv(path)
    )
    return df.select(
        "*",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_pos"),
    )


# Members of a listed page in the JSON catalog that are text, and those that are whole numbers.
_TEXT_MEMBERS = ("file", "pic_url", "tables_api_url")
_NUMBER_MEMBERS = ("id", "page", "pic_width", "pic_height")


def _member(name: str) -> str:
    return f"try_variant_get(_page, '$.{name}', 'variant')"


def _is_number(kind: str) -> str:
    """SQL for whether a JSON value's type, as ``schema_of_variant`` names it, is a number."""
    return f"({kind} IN ('BIGINT', 'DOUBLE', 'FLOAT') OR {kind} LIKE 'DECIMAL%')"


def _whole_number(name: str) -> Column:
    """A number without its fraction, or text that is a whole number; NULL for anything else."""
    value, kind = _member(name), f"schema_of_variant({_member(name)})"
    text = rf"regexp_extract(try_variant_get({value}, '$', 'string'), r'^\s*([+-]?[0-9]+)\s*\z', 1)"
    return F.expr(
        f"CASE WHEN {_is_number(kind)} THEN try_variant_get({value}, '$', 'bigint') "
        f"WHEN {kind} = 'STRING' THEN try_cast({text} AS bigint) END"
    ).alias(name)


def _flag() -> Column:
    """1 unless ``reverse`` is missing, null, false, zero or empty."""
    value = _member("reverse")
    return F.expr(
        f"CASE WHEN {_is_number(f'schema_of_variant({value})')} THEN int(try_variant_get({value}, '$', 'double') <> 0) "
        f"""ELSE int(coalesce(to_json({value}) NOT IN ('null', 'false', '""', '[]', '{{}}'), false)) END"""
    ).alias("reverse")


def catalog_listings(documents: DataFrame) -> DataFrame:
    """One row per page listed in the catalog ``documents`` (doc, body), repeats included.

    A body is a JSON object with the pages in its array ``data``; others give no rows. ``pos`` numbers the
    pages 1, 2, ... by doc, then by place in the array. Values are read by their JSON type, so the
    number 0 and the text "0" differ. The listing is stored before it is numbered.
    """
    spark = documents.sparkSession
    # The parser stops after the first value. In an array with a last element that no text can
    # foresee, whatever follows the body makes the array invalid or changes its length.
    seal = F.crc32(F.col("body").cast("binary"))
    # An object may name a member twice; the last one counts.
    with session_setting(spark, "spark.sql.variant.allowDuplicateKeys", "true"):
        sealed = F.try_parse_json(F.concat(F.lit("["), "body", F.lit(","), seal.cast("string"), F.lit("]")))
        parsed = documents.select("doc", seal.alias("_seal"), sealed.alias("_all"))
    whole = parsed.where("size(try_variant_get(_all, '$', 'array<variant>')) = 2 AND try_variant_get(_all, '$[1]', 'bigint') = _seal")
    pages = whole.select("doc", F.expr("posexplode(try_variant_get(_all, '$[0].data', 'array<variant>')) AS (_place, _page)"))
    text = "CASE WHEN schema_of_variant({0}) = 'STRING' THEN try_variant_get({0}, '$', 'string') END"
    rows = stored(pages.select(
        "doc", "_place",
        *[_whole_number(c) for c in _NUMBER_MEMBERS],
        *[F.expr(text.format(_member(c))).alias(c) for c in _TEXT_MEMBERS],
        _flag(),
    ))
    sizes = running_total(rows.groupBy("doc").agg(F.count("*").alias("_size")), ["doc"], "_size", "_before")
    return rows.join(sizes.select("doc", "_before"), "doc").select(
        (F.col("_before") + F.col("_place") + 1).alias("pos"), "id", "file", "page", "pic_url", "pic_width", "pic_height", "reverse", "tables_api_url"
    )


def read_catalog_json(spark: SparkSession, path: str) -> DataFrame:
    """The pages listed in the catalog's JSON files under ``path``, by file name (see ``catalog_listings``)."""
    files = spark.read.text(path, wholetext=True)
    return catalog_listings(files.select(F.col("_metadata.file_path").alias("doc"), F.col("value").alias("body")))


def read_catalog(catalog: DataFrame) -> DataFrame:
    """One row per listing, repeated listings included; ``reverse`` as 1 or 0."""
    return catalog.select(
        "pos", "id", "file", "page", "pic_url", "pic_width", "pic_height",
        F.when(F.col("reverse").cast("boolean"), 1).otherwise(0).alias("reverse"),
        "tables_api_url",
    )


def first_listings(catalog: DataFrame) -> DataFrame:
    """One row per catalog id, taken from its lowest-``pos`` listing."""
    cols = [c for c in catalog.columns if c not in ("id", "pos")]
    first = catalog.groupBy("id").agg(F.min_by(F.struct("pos", *cols), "pos").alias("_f"))
    return first.select("id", "_f.*").select("pos", "id", *cols)
