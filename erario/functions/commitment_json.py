"""Typed reading of the JSON-array text columns of commitments.

A commitment carries three JSON arrays as text: ``classificadores`` (budget
classifiers), ``itens`` (items, each with its own classifier array) and
``produto`` (product lines).  They are parsed with ``from_json`` against an
explicit schema holding only the keys a query needs, so the parser skips
everything else (a product description can run to thousands of characters).

Reading rules:

* a NULL column gives a NULL array and ``[]`` an empty one, so ``explode``
  yields no rows for either;
* keys are case-sensitive and a missing key gives NULL;
* integer codes (classifier type, product id) are read as text and cast, so
  ``33`` and ``"33"`` agree;
* money and quantity leaves are read as ``variant`` and cast to
  ``decimal(38,10)``: exact for numbers and quoted numbers alike, and a
  malformed number such as ``"1,5"`` fails instead of turning into 15.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, DataType, StringType, StructField, StructType,
                               VariantType)

from erario.functions.expressions import col_of

EXACT = "decimal(38,10)"

Converter = Callable[[Column], Column] | None

# Strict JSON: Spark's reader accepts single quotes and NaN/Infinity unless told not to.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _to_int(c: Column) -> Column:
    return c.cast("int")


def _to_bigint(c: Column) -> Column:
    return c.cast("bigint")


def _to_exact(c: Column) -> Column:
    return c.cast(EXACT)


# Classifier element: output name -> (JSON key, JSON type, converter).
CLASSIFIER_FIELDS: dict[str, tuple[str, DataType, Converter]] = {
    "cod_tipo": ("codigoTipoClassificador", StringType(), _to_int),
    "nome_tipo": ("nomeTipoClassificador", StringType(), None),
    "nome": ("nomeClassificador", StringType(), None),
    "valores": ("valoresClassificador", ArrayType(StringType()), None),
}

PRODUCT_FIELDS: dict[str, tuple[str, DataType, Converter]] = {
    "id": ("id", StringType(), _to_bigint),
    "nome": ("nomeProdutoGenerico", StringType(), None),
    "descricao": ("descricaoProdutoGenerico", StringType(), None),
    "unidade": ("unidadeFornecimentoGenerico", StringType(), None),
    "quantidade": ("quantidade", VariantType(), _to_exact),
    "preco_unitario": ("precoUnitario", VariantType(), _to_exact),
    "preco_total": ("precoTotal", VariantType(), _to_exact),
}


def _raw_struct(spec: dict, fields: Sequence[str]) -> StructType:
    return StructType([StructField(spec[f][0], spec[f][1], True) for f in fields])


def _typed_struct(spec: dict, fields: Sequence[str], element: Column) -> Column:
    parts = []
    for f in fields:
        key, _, convert = spec[f]
        value = element[key]
        parts.append((convert(value) if convert else value).alias(f))
    return F.struct(*parts)


def _classifier_fields(fields: Sequence[str] | None) -> list[str]:
    return list(CLASSIFIER_FIELDS) if fields is None else list(fields)


def _item_spec(classifier_fields: Sequence[str]) -> dict[str, tuple[str, DataType, Converter]]:
    raw_cls = ArrayType(_raw_struct(CLASSIFIER_FIELDS, classifier_fields))

    def typed_classifiers(c: Column) -> Column:
        return F.transform(c, lambda e: _typed_struct(CLASSIFIER_FIELDS, classifier_fields, e))

    return {
        "valor": ("valor", VariantType(), _to_exact),
        "resumo": ("classificadoresStr", StringType(), None),
        "classificadores": ("classificadores", raw_cls, typed_classifiers),
    }


def _parse(c: Column | str, spec: dict, fields: Sequence[str], strict: bool = True) -> Column:
    """The typed array in a text.  One that is not a JSON array ends the query, or reads as NULL if not ``strict``.

    The parser stops after the first complete value.  Wrapped in an array of
    its own, a text with anything behind that value is malformed or has two elements.
    """
    text = col_of(c)
    wrapped = F.from_json(F.concat(F.lit("["), text, F.lit("]")), ArrayType(ArrayType(_raw_struct(spec, fields))), STRICT_JSON)

    def only_value(parsed: Column) -> Column:
        value = F.when(F.size(parsed) == 1, F.get(parsed, F.lit(0)))
        if not strict:
            return value
        message = F.concat(F.lit("not a JSON array: "), F.substring(text, 1, 80))
        return F.when(text.isNull() | value.isNotNull(), value).otherwise(F.raise_error(message))

    # As the element of an array the parse has a name, and is not repeated for every use.
    raw = F.get(F.transform(F.array(wrapped), only_value), F.lit(0))
    return F.transform(raw, lambda e: _typed_struct(spec, fields, e))


def _full_spec(column: str) -> dict:
    return {"classificadores": CLASSIFIER_FIELDS, "itens": _item_spec(list(CLASSIFIER_FIELDS)),
            "produto": PRODUCT_FIELDS}[column]


def parse_raw(c: Column | str, column: str) -> Column:
    """The untyped parse of a whole JSON column (every key, JSON leaf types); NULL unless it is one array.

    The parser stops after the first complete value.  Wrapped in an array of
    its own, a text with anything behind that value is malformed or has two elements.
    """
    spec = _full_spec(column)
    text = F.concat(F.lit("["), col_of(c), F.lit("]"))
    parsed = F.from_json(text, ArrayType(ArrayType(_raw_struct(spec, list(spec)))), STRICT_JSON)
    return F.when(F.size(parsed) == 1, F.get(parsed, F.lit(0)))


def type_raw(raw: Column, column: str) -> Column:
    """Typed elements from :func:`parse_raw`, so one parse serves both checking and typing."""
    spec = _full_spec(column)
    return F.transform(raw, lambda e: _typed_struct(spec, list(spec), e))


def classifiers(c: Column | str = "classificadores", fields: Sequence[str] | None = None,
                strict: bool = True) -> Column:
    """``array<struct<cod_tipo int, nome_tipo, nome, valores array<string>>>`` (or a subset).

    A text that is not a JSON array ends the query with an error; without ``strict`` it reads as NULL.
    """
    return _parse(c, CLASSIFIER_FIELDS, _classifier_fields(fields), strict)


def items(c: Column | str = "itens", fields: Sequence[str] | None = None,
          classifier_fields: Sequence[str] | None = None, strict: bool = True) -> Column:
    """``array<struct<valor decimal(38,10), resumo, classificadores array<classifier>>>``."""
    spec = _item_spec(_classifier_fields(classifier_fields))
    return _parse(c, spec, list(spec) if fields is None else list(fields), strict)


def products(c: Column | str = "produto", fields: Sequence[str] | None = None, strict: bool = True) -> Column:
    """``array<struct<id bigint, nome, descricao, unidade, quantidade, preco_unitario, preco_total>>``."""
    return _parse(c, PRODUCT_FIELDS, list(PRODUCT_FIELDS) if fields is None else list(fields), strict)


CLASSIFIER_TYPE = "struct<cod_tipo:int,nome_tipo:string,nome:string,valores:array<string>>"
STAGED_CLASSIFIERS = f"array<{CLASSIFIER_TYPE}>"
STAGED_ITEMS = f"array<struct<valor:{EXACT},resumo:string,classificadores:array<{CLASSIFIER_TYPE}>>>"
STAGED_PRODUCTS = (f"array<struct<id:bigint,nome:string,descricao:string,unidade:string,"
                   f"quantidade:{EXACT},preco_unitario:{EXACT},preco_total:{EXACT}>>")

# Type codes of the classifiers the mart decomposes.
EXPENSE_NATURE = 33
FUNDING_SOURCE = 28
WORK_PROGRAM = 67
