"""Raw monthly credit extracts, read as text and stacked in arrival order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelforge.functions.text import MISSING_TOKENS, null_tokens
from panelforge.operators.model import rename_columns
from panelforge.session import stored

# The 28 raw fields of an extract, in file order.
RAW_FIELDS = [
    "id", "customer_id", "month", "name", "age", "ssn", "occupation", "annual_income",
    "monthly_inhand_salary", "num_bank_accounts", "num_credit_card", "interest_rate",
    "num_of_loan", "type_of_loan", "delay_from_due_date", "num_of_delayed_payment",
    "changed_credit_limit", "num_credit_inquiries", "credit_mix", "outstanding_debt",
    "credit_utilization_ratio", "credit_history_age", "payment_of_min_amount",
    "total_emi_per_month", "amount_invested_monthly", "payment_behaviour",
    "monthly_balance", "credit_score",
]
LABEL_FIELD = "credit_score"

# Names of the same fields in the cleaned tables, in the same order.
PANEL_NAMES = [
    "ID", "Id_do_Cliente", "Mes", "Nome", "Idade", "SSN", "Profissao", "Renda_Anual",
    "Salario_Liquido_Mensal", "Numero_de_Contas_Bancarias", "Numero_de_Cartoes_de_Credito", "Taxa_de_Juros",
    "Numero_de_Emprestimos", "Tipo_de_Emprestimo", "Atraso_na_Data_de_Vencimento", "Numero_de_Pagamentos_Atrasados",
    "Quantidade_de_Mudancas_de_Limite", "Numero_de_Consultas_de_Credito", "Tipos_de_Creditos", "Saldo_Devedor",
    "Taxa_de_Utilizacao_de_Credito", "Tempo_de_Uso_de_Credito_em_Meses", "Pagamento_do_Valor_Minimo",
    "Valor_Total_em_Parcelas_Mensais", "Valor_Total_Investido_Mensalmente", "Comportamento_de_Pagamento",
    "Saldo_Mensal", "Pontuacao_de_Credito",
]


def extract_schema(with_label: bool = True, position: str = "line_no") -> T.StructType:
    """All-text schema of one extract, plus its line-number column."""
    fields = [T.StructField(position, T.LongType(), True)]
    fields += [T.StructField(f, T.StringType(), True) for f in RAW_FIELDS
               if with_label or f != LABEL_FIELD]
    return T.StructType(fields)


def numbered_records(files: DataFrame, fields: list[Column], name: str = "line_no") -> DataFrame:
    """``fields`` of text files with the records numbered from 1, in the order of file names and of lines.

    Each task numbers the blocks of files that it reads; the counts of the blocks
    before add up to the first number of a block.  The rows are stored in between, so
    that both steps see the same blocks.
    """
    place = [F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_block"),
             F.monotonically_increasing_id().alias("_at")]
    read = stored(files.select(*fields, *place), "numbered-records")
    # One row for each block of a file, so this window is small.
    blocks = read.groupBy("_file", "_block").agg(F.count(F.lit(1)).alias("_n"), F.min("_at").alias("_first"))
    before = F.sum("_n").over(Window.orderBy("_file", "_block")) - F.col("_n")
    starts = blocks.select("_file", "_block", (before - F.col("_first") + 1).alias("_shift"))
    # The broadcast has one row for each block; without it, all records of large tables would be exchanged.
    return read.join(F.broadcast(starts), ["_file", "_block"]).withColumn(name, F.col("_at") + F.col("_shift")).drop("_file", "_block", "_at", "_shift")


def read_extract(spark: SparkSession, path: str, with_label: bool = True,
                 fmt: str = "parquet", line_breaks: bool = True) -> DataFrame:
    """Read one extract as text, fields found by name.

    A CSV extract is a file, or a folder of files with the same header, in any column
    order and letter case; ``line_no`` is then the record's position in it.  Where values
    may hold ``line_breaks``, each file is read by one task; else large files are split.
    """
    schema = extract_schema(with_label)
    if fmt != "csv":
        return spark.read.schema(schema).format(fmt).load(path)
    rows = spark.read.csv(path, header=True, escape='"', multiLine=line_breaks,
                          ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    columns = {c.strip().lower(): c for c in rows.columns}
    missing = [f for f in schema.names[1:] if f not in columns]
    if missing:
        raise ValueError(f"{path} has no column {', '.join(missing)}")
    return numbered_records(rows, [F.col(f"`{columns[f]}`").alias(f) for f in schema.names[1:]]).select(*schema.names)


def null_missing_tokens(df: DataFrame, fields=RAW_FIELDS, tokens=MISSING_TOKENS) -> DataFrame:
    """Turn whole-field missing-value tokens into null, leaving any other text exactly."""
    present = [f for f in fields if f in df.columns]
    return df.withColumns({f: null_tokens(f, tokens) for f in present})


def stack_extracts(frames: list[DataFrame], source: str = "src") -> DataFrame:
    """Stack extracts by column name, in the given order, missing columns as null.

    Each frame gets its index as ``source``; (source, line_no) is the arrival order.
    """
    out = None
    for i, frame in enumerate(frames):
        tagged = frame.withColumn(source, F.lit(i).cast("int"))
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    return out


def raw_columns(df: DataFrame, source: str = "src") -> DataFrame:
    """Project to src, line_no and the 28 raw fields, in that order."""
    return df.select(F.col(source).cast("int").alias("src"), F.col("line_no").cast("long").alias("line_no"),
                     *[F.col(f).cast("string").alias(f) for f in RAW_FIELDS])


def ingest_extracts(spark: SparkSession, test_path: str, train_path: str,
                    fmt: str = "parquet", line_breaks: bool = True) -> DataFrame:
    """Both extracts as text with tokens nulled: September-December first (src 0),
    then January-August (src 1), each in file order."""
    test = read_extract(spark, test_path, with_label=False, fmt=fmt, line_breaks=line_breaks)
    train = read_extract(spark, train_path, with_label=True, fmt=fmt, line_breaks=line_breaks)
    return raw_columns(null_missing_tokens(stack_extracts([test, train])))


def delivered_extracts(spark: SparkSession, test_path: str, train_path: str, line_breaks: bool = True) -> DataFrame:
    """Both extracts from CSV files, stacked as text under the names of the cleaned tables."""
    rows = ingest_extracts(spark, test_path, train_path, "csv", line_breaks)
    return rename_columns(rows, {"line_no": "row_no", **dict(zip(RAW_FIELDS, PANEL_NAMES))})
