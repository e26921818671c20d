"""Silver models: typed, trimmed views of the bronze product, ticket and user tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskstar.functions.columns import (
    blank_to_null,
    hash_bucket,
    is_decimal_text,
    is_integer_text,
    parse_iso_date,
    strip_whitespace,
    trim_spaces,
)


def _as_of(as_of) -> F.Column:
    return F.lit(as_of).cast("timestamp")


def _opt(df: DataFrame, name: str, type_name: str = "string") -> F.Column:
    """Column ``name`` if present, else a typed NULL (inputs from different loaders differ)."""
    return F.col(name) if name in df.columns else F.lit(None).cast(type_name)


def stg_products(bronze: DataFrame, as_of, require_title: bool = False) -> DataFrame:
    """Silver products: rows with an id and a positive price (NULL, NaN, 0 and negatives dropped).

    Text is trimmed of spaces and no-break spaces only, category lower-cased; ``image_url`` is the
    ``image`` column, or ``thumbnail`` for API-shaped input.
    """
    price = F.col("price").cast("double")
    keep = F.col("id").isNotNull() & (price > 0) & ~F.isnan(price)
    if require_title:
        keep = keep & F.col("title").isNotNull()
    image = _opt(bronze, "image") if "image" in bronze.columns else _opt(bronze, "thumbnail")
    return bronze.where(keep).select(
        F.col("id").cast("int").alias("product_id"),
        trim_spaces("title").alias("product_name"),
        price.alias("price_usd"),
        F.lower(trim_spaces("category")).alias("category"),
        trim_spaces(_opt(bronze, "description")).alias("description"),
        image.alias("image_url"),
        _opt(bronze, "snapshot_month").alias("snapshot_month"),
        _as_of(as_of).alias("updated_at"),
    )


TICKET_CHECKED_TEXT = ("product_id", "date_of_purchase", "customer_satisfaction_rating", "resolution_time_hrs")


#: Ticket CSV headers whose normalised form differs from the staged column name.
HEADER_ALIASES = {"resolution_time_(hrs)": "resolution_time_hrs"}


def _snake_case_tickets(bronze: DataFrame) -> DataFrame:
    """Accept the export with its spaced headers (``Ticket ID``) or already normalised names."""
    if all(c == c.strip().lower().replace(" ", "_") for c in bronze.columns):
        return bronze
    names = [c.strip().lower().replace(" ", "_") for c in bronze.columns]
    return bronze.toDF(*[HEADER_ALIASES.get(n, n) for n in names])


def _trimmed_ticket_fields(bronze: DataFrame) -> DataFrame:
    bronze = _snake_case_tickets(bronze)
    names = ["ticket_id", "product_purchased", "product_id", "date_of_purchase", "ticket_type",
             "ticket_status", "customer_satisfaction_rating", "resolution_time_hrs", "snapshot_month"]
    return bronze.select(*[blank_to_null(trim_spaces(F.col(n).cast("string"))).alias(n) for n in names])


def _type_checks() -> list[tuple[str, str, F.Column]]:
    """Typed values of the export: raw column, staged column, and whether the value has the type."""
    return [
        ("product_id", "product_id", is_integer_text("product_id")),
        ("date_of_purchase", "purchase_date", parse_iso_date("date_of_purchase").isNotNull()),
        ("customer_satisfaction_rating", "satisfaction_score", is_decimal_text("customer_satisfaction_rating")),
        ("resolution_time_hrs", "resolution_time_hrs", is_decimal_text("resolution_time_hrs")),
    ]


def _ticket_type_errors() -> F.Column:
    """Text naming the first value of a row that fails its type, NULL for a clean row."""
    out = F.lit(None).cast("string")
    for name, _, ok in reversed(_type_checks()):
        out = F.when(F.col(name).isNotNull() & ~ok, F.lit(f"bad {name}")).otherwise(out)
    return out


def _staged_ticket_columns(as_of, typed: dict[str, F.Column]) -> list[F.Column]:
    return [
        F.col("ticket_id"),
        typed["product_id"].alias("product_id"),
        F.col("product_purchased").alias("product_name_raw"),
        typed["purchase_date"].alias("purchase_date"),
        F.lower("ticket_type").alias("issue_type"),
        F.col("ticket_status"),
        typed["satisfaction_score"].alias("satisfaction_score"),
        typed["resolution_time_hrs"].alias("resolution_time_hrs"),
        F.col("snapshot_month"),
        _as_of(as_of).alias("updated_at"),
    ]


def stg_tickets_split(bronze: DataFrame, as_of) -> tuple[DataFrame, DataFrame]:
    """Silver tickets and the quarantined rows, from one pass over the export.

    Values are trimmed of spaces and no-break spaces, empty text is NULL, rows without a ticket id
    are dropped. A row with a non-NULL value failing its type (product id, purchase date, rating,
    hours) is quarantined with the reason instead of failing the job.
    """
    t = _trimmed_ticket_fields(bronze).where(F.col("ticket_id").isNotNull())
    t = t.withColumn("_reject", _ticket_type_errors())
    good = t.where(F.col("_reject").isNull()).select(*_staged_ticket_columns(as_of, {
        "product_id": F.col("product_id").cast("int"),
        "purchase_date": parse_iso_date("date_of_purchase"),
        "satisfaction_score": F.col("customer_satisfaction_rating").cast("double"),
        "resolution_time_hrs": F.col("resolution_time_hrs").cast("double"),
    }))
    rejects = t.where(F.col("_reject").isNotNull()).withColumnRenamed("_reject", "reject_reason")
    return good, rejects


def stg_tickets(bronze: DataFrame, as_of) -> DataFrame:
    """Silver tickets (see :func:`stg_tickets_split`), without the quarantine."""
    return stg_tickets_split(bronze, as_of)[0]


def recover_tickets(bronze: DataFrame, as_of) -> DataFrame:
    """The tickets that :func:`stg_tickets_split` quarantines, with every value that can be read.

    Columns are those of the silver tickets, a value that fails its type being NULL, and
    ``failed_columns`` names these. A product id written as a decimal number without a fraction
    (``21.0``) is read as that whole number, and named as well.
    """
    t = _trimmed_ticket_fields(bronze).where(F.col("ticket_id").isNotNull())
    whole = F.when(F.col("product_id").rlike(r"^-?[0-9]+\.0+\z"), F.regexp_replace("product_id", r"\.0+\z", "")).otherwise(F.col("product_id"))
    number = lambda name: F.when(is_decimal_text(name), F.col(name).try_cast("double"))
    failed = F.array_compact(F.array(*[F.when(F.col(raw).isNotNull() & ~ok, F.lit(staged)) for raw, staged, ok in _type_checks()]))
    return t.where(_ticket_type_errors().isNotNull()).select(*_staged_ticket_columns(as_of, {
        "product_id": F.when(is_integer_text(whole), whole.try_cast("int")),
        "purchase_date": parse_iso_date("date_of_purchase"),
        "satisfaction_score": number("customer_satisfaction_rating"),
        "resolution_time_hrs": number("resolution_time_hrs"),
    }), failed.alias("failed_columns"))


def stg_tickets_hashed(bronze: DataFrame, as_of, n: int = 20) -> DataFrame:
    """Silver tickets for exports without a trustworthy product id.

    The product id is derived from the product name (:func:`hash_bucket` into 1..n), casts are
    lenient (bad values become NULL, no row is rejected) and resolution hours are NULL.
    """
    bronze = _snake_case_tickets(bronze)
    rating = strip_whitespace("customer_satisfaction_rating")
    return bronze.where(F.col("ticket_id").isNotNull()).select(
        strip_whitespace("ticket_id").alias("ticket_id"),
        hash_bucket("product_purchased", n).alias("product_id"),
        strip_whitespace("product_purchased").alias("product_name_raw"),
        parse_iso_date(strip_whitespace("date_of_purchase")).alias("purchase_date"),
        F.lower(strip_whitespace("ticket_type")).alias("issue_type"),
        strip_whitespace("ticket_status").alias("ticket_status"),
        F.when(is_decimal_text(rating), rating.try_cast("double")).alias("satisfaction_score"),
        F.lit(None).cast("double").alias("resolution_time_hrs"),
        F.col("snapshot_month"),
        _as_of(as_of).alias("updated_at"),
    )


def stg_users(bronze_users: DataFrame, month: str, as_of) -> DataFrame:
    """Silver users: typed and renamed API users with country and tier; rows without an id dropped.

    Accepts the nested API shape (``firstName``, ``address.country``) or flattened bronze rows
    (``first_name``, ``country``).
    """
    cols = bronze_users.columns
    first = F.col("firstName") if "firstName" in cols else _opt(bronze_users, "first_name")
    last = F.col("lastName") if "lastName" in cols else _opt(bronze_users, "last_name")
    country = F.col("address.country") if "address" in cols else _opt(bronze_users, "country")
    return bronze_users.where(F.col("id").isNotNull()).select(
        F.col("id").cast("long").alias("user_id"),
        _opt(bronze_users, "username").alias("username"),
        _opt(bronze_users, "email").alias("email"),
        first.alias("first_name"),
        last.alias("last_name"),
        _opt(bronze_users, "gender").alias("gender"),
        _opt(bronze_users, "age", "int").cast("int").alias("age"),
        country.alias("country"),
        _opt(bronze_users, "customer_tier").alias("customer_tier"),
        F.lit(month).alias("snapshot_month"),
        _as_of(as_of).alias("updated_at"),
    )
