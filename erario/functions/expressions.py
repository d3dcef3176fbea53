"""Column expressions shared by the reports and the mart load.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_sentinel(c: Column | str) -> Column:
    """Treat the exact text ``'NULL'`` as a missing value."""
    return F.nullif(col_of(c), F.lit("NULL"))


def date_from_text(c: Column | str) -> Column:
    """The ISO date written in the first ten characters (``YYYY-MM-DD`` or a timestamp)."""
    return F.substring(col_of(c), 1, 10).cast("date")


def posting_date(c: Column | str) -> Column:
    """Posting dates carry the text ``'NULL'`` as well as real NULLs."""
    return date_from_text(null_sentinel(c))


def date_key(c: Column | str) -> Column:
    """A date as the integer ``YYYYMMDD``."""
    d = col_of(c)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def digits_only(c: Column | str) -> Column:
    """The text with every non-digit character removed."""
    return F.regexp_replace(col_of(c), "[^0-9]", "")


def tax_id_kind(c: Column | str) -> Column:
    """``FISICA`` for an 11-digit CPF, ``JURIDICA`` for anything else."""
    return F.when(F.length(digits_only(c)) == 11, F.lit("FISICA")).otherwise(F.lit("JURIDICA"))


def code_labels(c: Column | str, mapping: Mapping[str, str], default: str | None = None) -> Column:
    """Simple ``CASE code WHEN ... THEN label`` over text codes."""
    c = col_of(c)
    expr = None
    for code, label in mapping.items():
        expr = (F.when(c == code, F.lit(label)) if expr is None
                else expr.when(c == code, F.lit(label)))
    fallback = F.lit(default).cast("string")
    return fallback if expr is None else expr.otherwise(fallback)


# Economic category of an expense nature (first segment), as published in the budget manual.
CATEGORY_LABELS = {
    "3": "Despesas Correntes",
    "4": "Despesas de Capital",
    "9": "Reserva de Contingência",
}

# Expense group (second segment of an expense nature).
GROUP_LABELS = {
    "1": "Pessoal e Encargos Sociais",
    "2": "Juros e Encargos da Dívida",
    "3": "Outras Despesas Correntes",
    "4": "Investimentos",
    "5": "Inversões Financeiras",
    "6": "Amortização da Dívida",
}

# Funding-source kind (first segment of a funding source); anything else is "Outros Recursos".
SOURCE_LABELS = {
    "1": "Recursos Ordinários",
    "2": "Recursos Vinculados",
    "3": "Recursos Próprios Estaduais",
    "5": "Recursos Próprios",
    "6": "Recursos Vinculados Estaduais",
    "7": "Transferências Federais",
    "8": "Operações de Crédito",
}
SOURCE_DEFAULT_LABEL = "Outros Recursos"

# Month names, January first, and ISO weekday names, Monday first (Portuguese).
MONTH_NAMES_PT = ["Janeiro", "Fevereiro", "Março", "Abril", "Maio", "Junho", "Julho",
                  "Agosto", "Setembro", "Outubro", "Novembro", "Dezembro"]
WEEKDAY_NAMES_PT = ["Segunda-feira", "Terça-feira", "Quarta-feira", "Quinta-feira",
                    "Sexta-feira", "Sábado", "Domingo"]
MONTH_NAMES_EN = ["January", "February", "March", "April", "May", "June", "July",
                  "August", "September", "October", "November", "December"]
WEEKDAY_NAMES_EN = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def iso_weekday(c: Column | str) -> Column:
    """ISO day of the week: Monday 1 to Sunday 7."""
    return F.weekday(col_of(c)) + 1


def month_name(c: Column | str, locale: str = "pt") -> Column:
    names = MONTH_NAMES_PT if locale == "pt" else MONTH_NAMES_EN
    return F.element_at(F.array(*[F.lit(n) for n in names]), F.month(col_of(c)))


def weekday_name(c: Column | str, locale: str = "pt") -> Column:
    names = WEEKDAY_NAMES_PT if locale == "pt" else WEEKDAY_NAMES_EN
    return F.element_at(F.array(*[F.lit(n) for n in names]), iso_weekday(c))


def half_year(c: Column | str) -> Column:
    return F.when(F.month(col_of(c)) <= 6, F.lit(1)).otherwise(F.lit(2))


def month_start(c: Column | str) -> Column:
    return F.trunc(col_of(c), "month")


def round_half_up(c: Column, scale: int) -> Column:
    """Decimal rounding with halves away from zero (Spark's ``round`` on decimals)."""
    return F.round(c, scale)
