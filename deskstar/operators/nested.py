"""Nested inputs: product messages, saved API products, users and carts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from deskstar.functions.columns import mean_of_field, month_text, review_count
from deskstar.schemas import PRODUCT_PAYLOAD_TEXT_SCHEMA

INTEGER_TEXT = r"^\s*-?[0-9]+\s*$"
NUMBER_TEXT = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def iso_text(as_of) -> F.Column:
    """``as_of`` as ISO 8601 text with a UTC offset, e.g. ``2024-07-01T00:00:00+00:00``."""
    return F.date_format(F.lit(as_of).cast("timestamp"), "yyyy-MM-dd'T'HH:mm:ssxxx")


def _payload(messages: DataFrame) -> DataFrame:
    text = F.col("value").cast("string")
    # The parser stops after the first value: inside an array or another object, what follows it shows.
    alone = ((F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1)
             & (F.get_json_object(F.concat(F.lit('{"_v":'), text, F.lit(',"_end":1}')), "$._end") == "1"))
    is_object = F.coalesce(F.is_valid_utf8(text) & F.json_object_keys(text).isNotNull() & alone, F.lit(False))
    return messages.select("*", text.alias("_text"), is_object.alias("_ok"),
                           F.from_json(text, PRODUCT_PAYLOAD_TEXT_SCHEMA).alias("_p"))


def decode_products_split(messages: DataFrame, as_of) -> tuple[DataFrame, DataFrame]:
    """Decode product messages into the 8-field lake schema, and the rejected messages.

    Every field is parsed as text (so ``"7"`` and ``7`` both read as 7), then typed; a missing key,
    a JSON null or a value that does not parse takes the default: id 0, price 0.0, empty text,
    category ``unknown``, month of ``as_of``. A value that is not a UTF-8 JSON object is rejected.
    """
    p = _payload(messages)

    def field(name: str) -> F.Column:
        return F.col(f"_p.{name}")

    num_id = F.when(field("id").rlike(INTEGER_TEXT), F.trim(field("id")).try_cast("long"))
    num_price = F.when(field("price").rlike(NUMBER_TEXT), F.trim(field("price")).try_cast("double"))
    decoded = p.where("_ok").select(
        "topic", "partition", "offset", "timestamp",
        F.coalesce(num_id, F.lit(0).cast("long")).alias("id"),
        F.coalesce(field("title"), F.lit("")).alias("title"),
        F.coalesce(num_price, F.lit(0.0)).alias("price"),
        F.coalesce(field("description"), F.lit("")).alias("description"),
        F.coalesce(field("category"), F.lit("unknown")).alias("category"),
        F.coalesce(field("image"), F.lit("")).alias("image"),
        F.coalesce(field("snapshot_month"), month_text(F.lit(as_of).cast("timestamp"))).alias("snapshot_month"),
        iso_text(as_of).alias("ingested_at"),
    )
    rejects = p.where(~F.col("_ok")).select("topic", "partition", "offset", "timestamp",
                                            F.col("_text").alias("value"))
    return decoded, rejects


def decode_products(messages: DataFrame, as_of) -> DataFrame:
    """Decoded product rows (see :func:`decode_products_split`)."""
    return decode_products_split(messages, as_of)[0]


def window_payload(messages: DataFrame) -> DataFrame:
    """Category, price, broker time and offset of each product message, for event-time windows.

    Price is a JSON number or numeric text, else NULL; a missing or NULL category is ``unknown``;
    messages that are not JSON objects are skipped.
    """
    p = _payload(messages)
    price = F.when(F.col("_p.price").rlike(NUMBER_TEXT), F.trim("_p.price").try_cast("double"))
    return p.where("_ok").select(
        F.coalesce(F.col("_p.category"), F.lit("unknown")).alias("category"),
        price.alias("price"), F.col("timestamp").alias("ts"), "topic", "partition", "offset")


def flatten_json(df: DataFrame, sep: str = ".") -> DataFrame:
    """Nested structs become top-level columns named by their path; arrays stay whole."""
    cols = []

    def walk(schema: StructType, prefix: list[str]):
        for f in schema.fields:
            path = prefix + [f.name]
            if isinstance(f.dataType, StructType):
                walk(f.dataType, path)
            else:
                ref = F.col(".".join(f"`{p}`" for p in path))
                cols.append(ref.alias(sep.join(path)))

    walk(df.schema, [])
    return df.select(*cols)


def _text_or_empty(name: str) -> F.Column:
    return F.coalesce(F.col(name), F.lit(""))


def flatten_products(products: DataFrame, month: str) -> DataFrame:
    """Bronze products from API records: snake-case names, review mean and count, month tag."""
    return products.select(
        "id", "title", "price",
        F.col("discountPercentage").alias("discount_percentage"),
        "rating", "stock",
        _text_or_empty("brand").alias("brand"),
        _text_or_empty("category").alias("category"),
        _text_or_empty("availabilityStatus").alias("availability_status"),
        _text_or_empty("warrantyInformation").alias("warranty"),
        _text_or_empty("returnPolicy").alias("return_policy"),
        mean_of_field("reviews", "rating").alias("avg_review_rating"),
        review_count("reviews").alias("review_count"),
        F.lit(month).alias("snapshot_month"),
    )


def flatten_users(users: DataFrame, month: str) -> DataFrame:
    """Bronze users from API records: city and country lifted from the address, month tag."""
    return users.select(
        "id",
        _text_or_empty("firstName").alias("first_name"),
        _text_or_empty("lastName").alias("last_name"),
        "age",
        _text_or_empty("gender").alias("gender"),
        _text_or_empty("email").alias("email"),
        F.coalesce(F.col("address.city"), F.lit("")).alias("city"),
        F.coalesce(F.col("address.country"), F.lit("")).alias("country"),
        F.lit(month).alias("snapshot_month"),
    )


def explode_carts(carts: DataFrame, month: str) -> DataFrame:
    """One bronze row per cart item; empty carts give no row; a missing discount is 0.0."""
    items = carts.select(F.col("id").alias("cart_id"), F.col("userId").alias("user_id"),
                         F.explode("products").alias("item"))
    return items.select(
        "cart_id", "user_id",
        F.col("item.id").alias("product_id"),
        F.col("item.quantity").alias("quantity"),
        F.col("item.price").alias("price"),
        F.col("item.total").alias("total"),
        F.coalesce(F.col("item.discountPercentage"), F.lit(0.0)).alias("discount_pct"),
        F.lit(month).alias("snapshot_month"),
    )


def records_from_document(doc: DataFrame, envelope: str | None = None) -> DataFrame:
    """One row per record of a saved API response: a bare array, or the ``envelope`` list."""
    if envelope is None:
        return doc
    field = doc.schema[envelope].dataType
    if not isinstance(field, ArrayType):
        raise ValueError(f"envelope {envelope!r} is not a list")
    return doc.select(F.inline(F.col(envelope)))
