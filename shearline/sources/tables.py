"""Reading the raw sheet tables.

Every sheet table is stored as Parquet under one folder, one ``<name>.parquet`` per table.
Readers select only the columns an operator needs so the scan reads nothing else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Raw sheet columns, as the exports name them.
SIGNUP_COLUMNS = ("data_hora", "nome", "telefone", "data_nascimento", "bairro", "indicacao", "tel_indicacao")
VISIT_COLUMNS = ("data_hora", "servico", "telefone")
PRICE_COLUMNS = ("servico", "data_criacao", "valor")
GOAL_COLUMNS = ("mes", "ano", "meta")
HISTORY_COLUMNS = ("data_referencia", "insight_gerado", "metricas_json", "criado_em")
LEGACY_CUSTOMER_COLUMNS = ("ID", "Nome", "Data_Nascimento", "Bairro", "Cidade", "Sexo")
LEGACY_SALE_COLUMNS = ("ID", "ID_Cliente", "Data_Venda", "Tipo_Venda", "Valor")
SHEET_LINE_COLUMNS = ("line_id", "export_id", "tab", "exported_at", "line_no", "line")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, columns=None, spread: bool = False) -> DataFrame:
    """Read one sheet table, optionally keeping only ``columns``.

    With ``spread``, a table that arrives in fewer scan partitions than the session has
    cores (a large file written as one row group cannot be split) is redistributed
    before any parsing, so the text cleaning runs on every core.  Rows are hashed on
    their physical position (file and row index), which is unique, so the spread is
    deterministic on retries and no repeated value can pile up in one task.  Inputs
    already split into enough partitions, as at cluster scale, are left alone.
    """
    df = spark.read.parquet(table_path(tables_dir, name))
    wanted = list(columns) if columns is not None else df.columns
    cores = spark.sparkContext.defaultParallelism
    if spread and df.rdd.getNumPartitions() < cores:
        position = [F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row")]
        return df.select(*wanted, *position).repartition(cores, "_file", "_row").drop("_file", "_row")
    return df.select(*wanted)


def signups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "signups", SIGNUP_COLUMNS)


def visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "visits", VISIT_COLUMNS, spread=True)


def price_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "price_list", PRICE_COLUMNS)


def monthly_goals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "monthly_goals", GOAL_COLUMNS)


def insight_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "insight_log", HISTORY_COLUMNS)


def legacy_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "legacy_customers", LEGACY_CUSTOMER_COLUMNS)


def legacy_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "legacy_sales", LEGACY_SALE_COLUMNS)


def sheet_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "sheet_lines", SHEET_LINE_COLUMNS)
