"""Bronze and silver layers: calendar order, the personal/banking split,
latest snapshots, and the full refresh that writes them."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from panelforge.functions.codes import month_number
from panelforge.operators.blocks import DEFAULT_BLOCK_ROWS, partition_by_block, with_block
from panelforge.operators.model import dimension_fact_join, latest_per_key
from panelforge.operators.scan import Scan, scan_columns
from panelforge.plans.checks import CUSTOMER, assert_no_violations, invariant_violations
from panelforge.plans.credit import BRONZE_COLUMNS, BRONZE_DDL, KEY, clean_panel
from panelforge.session import path_exists, stored
from panelforge.sources.layers import read_layer, write_layer

PERSONAL_COLUMNS = ["Id_do_Cliente", "Nome", "Idade", "SSN", "Profissao"]
BANKING_COLUMNS = [
    "Id_do_Cliente", "ID", "Mes", "Renda_Anual", "Salario_Liquido_Mensal", "Saldo_Mensal",
    "Taxa_de_Juros", "Numero_de_Emprestimos", "Tipo_de_Emprestimo", "Atraso_na_Data_de_Vencimento",
    "Numero_de_Pagamentos_Atrasados", "Quantidade_de_Mudancas_de_Limite",
    "Numero_de_Consultas_de_Credito", "Tipos_de_Creditos", "Saldo_Devedor",
    "Taxa_de_Utilizacao_de_Credito", "Tempo_de_Uso_de_Credito_em_Meses", "Pagamento_do_Valor_Minimo",
    "Valor_Total_em_Parcelas_Mensais", "Valor_Total_Investido_Mensalmente",
    "Comportamento_de_Pagamento", "Pontuacao_de_Credito", "Numero_de_Contas_Bancarias",
    "Numero_de_Cartoes_de_Credito",
]
_TYPES = dict(BRONZE_COLUMNS)
PERSONAL_DDL = ", ".join(f"{c} {_TYPES[c]}" for c in PERSONAL_COLUMNS)
BANKING_DDL = ", ".join(f"{c} {_TYPES[c]}" for c in BANKING_COLUMNS)
PERSONAL_TABLE = "dados_pessoais"
BANKING_TABLE = "dados_bancarios"


def calendar_rank(month_col: str = "Mes") -> list:
    """Calendar order of a customer's rows: month (unknown last), then arrival."""
    return [F.coalesce(month_number(month_col), F.lit(13)), F.col("src"), F.col("line_no")]


def chronological_panel(raw: DataFrame, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Number each customer's rows in calendar order (null customers form one group)."""
    df = with_block(raw, "line_no", block_rows).withColumn("month_no", month_number("month"))
    df = partition_by_block(df.withColumn("_mo", F.coalesce(F.col("month_no"), F.lit(13))))
    scan = Scan(KEY, segment=("_mo", "src", "_blk"), null_group=True)
    out = scan_columns(df, scan, rownum="seq", tag="q")
    return out.select("src", "line_no", F.col(KEY).alias(CUSTOMER),
                      F.when(F.col("month_no").isNotNull(), F.col("month")).alias("Mes"),
                      "month_no", "seq")


def personal_table(bronze: DataFrame) -> DataFrame:
    """One row per customer (null once): personal fields of the latest calendar month."""
    return latest_per_key(bronze, CUSTOMER, calendar_rank(), PERSONAL_COLUMNS)


def banking_table(bronze: DataFrame, ordered: bool = False) -> DataFrame:
    """The 24 monthly financial columns of every bronze row, no personal field."""
    if ordered:
        bronze = bronze.orderBy(F.col(CUSTOMER).asc_nulls_last(), *calendar_rank())
    return bronze.select(*BANKING_COLUMNS)


def latest_banking_snapshot(bronze: DataFrame) -> DataFrame:
    """Each customer's banking row of their latest calendar month."""
    return latest_per_key(bronze, CUSTOMER, calendar_rank(), BANKING_COLUMNS)


def personal_banking_join(bronze: DataFrame, personal: DataFrame | None = None) -> DataFrame:
    """Banking rows with a customer id, each with its customer's personal fields."""
    personal = personal_table(bronze) if personal is None else personal
    # The persons come from a compressed table that looks small, so its size must not decide on a broadcast.
    joined = dimension_fact_join(bronze.select(*BANKING_COLUMNS), personal.hint("merge"), CUSTOMER)
    return joined.select(*BANKING_COLUMNS, *[c for c in PERSONAL_COLUMNS if c != CUSTOMER])


def _counted(df: DataFrame, name: str) -> tuple[DataFrame, Observation]:
    obs = Observation(name)
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


def assert_publishable(bronze: DataFrame) -> None:
    """Raise ``InvariantViolation`` if a table cleaned this way breaks a rule."""
    personal = personal_table(bronze)
    assert_no_violations(invariant_violations(bronze, personal, banking_table(bronze), personal_banking_join(bronze, personal)))


def write_silver(spark: SparkSession, bronze: DataFrame, root: str, fmt: str = "parquet") -> list[tuple[str, str, int]]:
    """Check a stored bronze table and write both silver tables from it; return (table, path, rows).

    Nothing is written when a rule is broken.
    """
    assert_publishable(bronze)
    out = []
    for name, df in ((PERSONAL_TABLE, personal_table(bronze)), (BANKING_TABLE, banking_table(bronze, ordered=True))):
        rel = f"silver/{name}"
        counted, obs = _counted(df, name)
        write_layer(counted, os.path.join(root, rel), fmt)
        out.append((name, rel, int(obs.get["rows"])))
    return out


def write_bronze(bronze: DataFrame, path: str, fmt: str = "parquet") -> int:
    """Write the bronze table (replacing it) and return its row count."""
    counted, obs = _counted(bronze, "bronze")
    write_layer(counted, path, fmt)
    return int(obs.get["rows"])


def full_refresh(spark: SparkSession, raw: DataFrame, root: str, profile: str = "as_coded",
                 fmt: str = "parquet", block_rows: int | None = None) -> DataFrame:
    """Rebuild bronze and both silver tables under ``root``, replacing them.

    Bronze is written first and read back with its declared schema, and the
    silver tables are computed from the stored bronze, so a rerun after an
    interrupted run repairs a partial publish.
    Returns (table, rows) for bronze, dados_pessoais and dados_bancarios.
    """
    bronze_path = os.path.join(root, "bronze")
    rows = [("bronze", write_bronze(clean_panel(raw, profile, block_rows), bronze_path, fmt))]
    bronze = read_layer(spark, bronze_path, BRONZE_DDL, fmt)
    rows += [(name, n) for name, _, n in write_silver(spark, bronze, root, fmt)]
    return spark.createDataFrame(rows, "table string, rows bigint")


def _layer_rows(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The three tables that a full refresh keeps under ``root``; bronze without the place of its rows."""
    layers = {"bronze": ("bronze", BRONZE_DDL), PERSONAL_TABLE: (f"silver/{PERSONAL_TABLE}", PERSONAL_DDL),
              BANKING_TABLE: (f"silver/{BANKING_TABLE}", BANKING_DDL)}
    return {name: read_layer(spark, os.path.join(root, path), ddl).drop("src", "line_no")
            for name, (path, ddl) in layers.items() if path_exists(spark, os.path.join(root, path))}


def row_digests(rows: DataFrame) -> DataFrame:
    """A 128-bit digest of each row; equal rows, nulls included, have equal digests."""
    # Adding zero makes one value of both signs of zero.
    values = [(F.col(c) + F.lit(0.0)).alias(c) if t == "double" else F.col(c) for c, t in rows.dtypes]
    return rows.select(F.unhex(F.md5(F.to_json(F.struct(*values)))).alias("digest"))


def refresh_changes(spark: SparkSession, raw: DataFrame, root: str, profile: str = "as_coded",
                    block_rows: int | None = None) -> DataFrame:
    """Run a full refresh at ``root`` and count the rows of each table that it removed and added.

    Equal rows are counted, so a row that was there three times and is there once counts as
    two removed.  Rows are compared by their digests, and those of the earlier rows are stored
    before their tables are replaced.
    Without earlier tables all rows are added.
    """
    before = {name: stored(row_digests(rows), "earlier-rows") for name, rows in _layer_rows(spark, root).items()}
    full_refresh(spark, raw, root, profile, block_rows=block_rows)
    changes = []
    for name, rows in _layer_rows(spark, root).items():
        both = row_digests(rows).withColumn("later", F.lit(True))
        if name in before:
            both = both.unionByName(before[name].withColumn("later", F.lit(False)))
        counts = both.groupBy("digest").agg(F.count_if(~F.col("later")).alias("b"), F.count_if("later").alias("a"))
        changes.append(counts.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(n) for n, c in {
            "rows_before": F.col("b"), "rows_after": F.col("a"), "removed": F.greatest(F.col("b") - F.col("a"), F.lit(0)),
            "added": F.greatest(F.col("a") - F.col("b"), F.lit(0))}.items()]).select(F.lit(name).alias("table"), "*"))
    return stored(reduce(DataFrame.unionByName, changes), "refresh-changes")


def publish_silver(spark: SparkSession, bronze: DataFrame, root: str, fmt: str = "parquet") -> DataFrame:
    """Publish only the two silver tables under ``root``/silver/; returns (table, path, rows)."""
    return spark.createDataFrame(write_silver(spark, bronze, root, fmt), "table string, path string, rows bigint")


def rebuild_silver_from_bronze(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """Restart after a stop: rebuild silver from the stored bronze, not the raw extracts."""
    bronze = read_layer(spark, os.path.join(root, "bronze"), BRONZE_DDL, fmt)
    rows = [(name, n) for name, _, n in write_silver(spark, bronze, root, fmt)]
    return spark.createDataFrame(rows, "table string, rows bigint")


def csv_roundtrip(spark: SparkSession, df: DataFrame, path: str, ddl: str) -> DataFrame:
    """Write a table as CSV with a header and read it back typed."""
    write_layer(df, path, "csv")
    return read_layer(spark, path, ddl, "csv")
