"""Rendering replies and transcripts from dialog output.

Replies are split by what their text needs: catalogue overviews take one-row
facts, category answers nest their (at most five) listings and state the price
span or the offers of the whole category, price searches report their match
count, and every other reply is worded from its own row.  Order prompts link to
the customer's order list instead of repeating it, so output grows with the
number of messages and not with the orders of busy customers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LINK_PREFIX = "/shop/"
# Followed by the customer's id: the customer's row of the order lists.
ORDERS_PREFIX = "/orders/"


def _text(code: str, *parts) -> F.Column:
    return F.when(F.col("reply_code") == code, F.concat(*[p if isinstance(p, F.Column) else F.lit(p) for p in parts]))


def price(col: str) -> F.Column:
    return F.format_number(F.col(col), 2)


def category_link(category: F.Column) -> F.Column:
    """Catalogue link of a category: spaces become hyphens."""
    return F.concat(F.lit(LINK_PREFIX), F.regexp_replace(category, " ", "-"))


LIST_CODES = ("list_orders", "list_orders_for_complaint")
# What rendered replies keep of a dialog reply, and what else the wording needs.
REPLY_COLUMNS = ["message_id", "session_id", "user_id", "seq", "ts", "reply_code", "said"]
WORDED_COLUMNS = ["order_id", "answer_field", "answer_value", "command_new_date"]
ITEM_TYPE = (
    "array<struct<rank:int,product_id:string,product_name:string,details:string,"
    "price:decimal(12,2),net_discounted_price:decimal(12,2),offer:string,r_product_id:string,"
    "r_product_name:string,r_details:string,r_price:decimal(12,2),"
    "r_net_discounted_price:decimal(12,2),r_offer:string>>"
)


def _template_text() -> F.Column:
    """Reply text for the codes that need no looked-up content besides the reply row."""
    order = F.concat(F.lit("Order "), F.col("order_id"))
    stage = F.concat(F.lit(" ("), F.coalesce("answer_value", F.lit("stage unknown")), F.lit(")"))
    return F.coalesce(
        _text("ask_complaint_has_order", "Does the complaint concern one of your orders (y/n)?"),
        _text("ask_complaint_text", "What went wrong? 'exit' leaves this form."),
        _text("ask_complaint_reason", order, " selected. What went wrong with it? 'exit' leaves this form."),
        _text("complaint", "Complaint about order ", F.col("order_id"), " saved."),
        _text("general_complaint", "Complaint saved."),
        _text("canned_complaint", "Thank you, your complaint has been noted."),
        _text("list_orders", "Which order number? Your orders are listed under the link; 'exit' goes back."),
        _text("list_orders_for_complaint",
              "Which order number is the complaint about? Your orders are listed under the link; 'exit' goes back."),
        _text("invalid_order_id", "No order of yours has this number. Type another one, or 'exit'."),
        _text("order_answer", order, ", ", F.regexp_replace(F.col("answer_field"), "_", " "), ": ",
              F.coalesce(F.col("answer_value"), F.lit("none recorded"))),
        _text("ask_cancel_reason", order, " can be cancelled. What is the reason?"),
        _text("cannot_cancel", order, stage, " is past cancelling."),
        _text("cancel_recorded", order, " has been cancelled."),
        _text("ask_new_date", order, " can be moved. Which day, as year-month-day? 'exit' goes back."),
        _text("invalid_date", "This is no date in the form year-month-day."),
        _text("date_out_of_window", "Deliveries can move to one, two or three days after the expected date."),
        _text("ask_reschedule_reason", "That day works. What is the reason for the change?"),
        _text("cannot_reschedule", order, stage, " is past rescheduling."),
        _text("reschedule_recorded", order, " now comes on ", F.col("command_new_date").cast("string"), "."),
        _text("other_request_details", order, " selected. What do you need?"),
        _text("main_menu", "You are at the start again."),
        _text("exited", "Left. You are at the start again."),
        _text("session_ended", "Chat closed."),
        F.lit("This message was not understood; other words may help."),
    )


def render_replies(
    routed: DataFrame,
    catalog_facts: DataFrame,
    category_answers: DataFrame,
    search_counts: DataFrame,
) -> DataFrame:
    """(message_id, session_id, user_id, seq, ts, reply_code, said, text, link, items) per message.

    ``routed`` are dialog replies with the facet and category of their intent.
    Each part is joined only to its own content: overviews to the one-row
    ``catalog_facts`` (categories, min_price, max_price, offers; read as scalar
    subqueries), and price searches to ``search_counts`` (message_id,
    search_category, n_products).  ``category_answers`` are the replies to
    category questions with their personalised listings (``items``) and with
    min_net_price, max_net_price and offers over the whole category.
    """
    code = F.col("reply_code")
    no_items = F.lit(None).cast(ITEM_TYPE)
    no_link = F.lit(None).cast("string")

    overview = routed.where(code == "overview").select(
        "*", *[catalog_facts.select(c).scalar().alias(c) for c in ("categories", "min_price", "max_price", "offers")]
    )
    overview_text = F.coalesce(
        F.when(F.col("facet") == "details", F.concat(F.lit("Categories: "), F.col("categories"))),
        F.when(F.col("facet") == "price",
               F.concat(F.lit("Prices: "), price("min_price"), F.lit(" to "), price("max_price"))),
        F.when(F.col("facet") == "offer", F.concat(F.lit("Offers: "), F.col("offers"))),
        F.lit("The catalogue is empty."),
    )
    overview = overview.select(*REPLY_COLUMNS, overview_text.alias("text"), no_link.alias("link"),
                               no_items.alias("items"))

    span = F.concat(F.lit(" Prices there: "), price("min_net_price"), F.lit(" to "), price("max_net_price"), F.lit("."))
    offers = F.concat(F.lit(" Offers there: "), F.nullif("offers", F.lit("")), F.lit("."))
    category_text = F.concat(
        F.when(F.size(F.coalesce(F.col("items"), F.array())) > 0, F.lit("Picked for you from "))
        .otherwise(F.lit("Nothing to show you from ")),
        F.col("category"),
        F.lit("."),
        F.coalesce(span, F.lit("")),
        F.coalesce(offers, F.lit("")),
    )
    category = category_answers.select(*REPLY_COLUMNS, category_text.alias("text"),
                               category_link(F.col("category")).alias("link"),
                               F.col("items").cast(ITEM_TYPE).alias("items"))

    searched = routed.where(code == "price_search").join(
        search_counts.select("message_id", "search_category", "n_products"), "message_id", "left"
    )
    search_text = F.concat(
        F.lit("Matches in "), F.coalesce(F.col("search_category"), F.lit("all")), F.lit(": "),
        F.coalesce(F.col("n_products"), F.lit(0)).cast("string"),
    )
    searched = searched.select(*REPLY_COLUMNS, search_text.alias("text"), no_link.alias("link"),
                               no_items.alias("items"))

    order_list = F.when(code.isin(*LIST_CODES), F.concat(F.lit(ORDERS_PREFIX), F.col("user_id")))
    other = routed.where(~code.isin("overview", "category", "price_search")).select(
        *REPLY_COLUMNS, _template_text().alias("text"), order_list.alias("link"), no_items.alias("items")
    )
    return overview.unionByName(category).unionByName(searched).unionByName(other)


def transcript(rendered: DataFrame) -> DataFrame:
    """(session_id, position, role, content, message_id): user line, then assistant line."""
    lines = F.array(
        F.struct(F.lit("user").alias("role"), F.col("said").alias("content")),
        F.struct(F.lit("assistant").alias("role"), F.col("text").alias("content")),
    )
    return rendered.select("session_id", "seq", "message_id", F.posexplode(lines).alias("pos", "line")).select(
        "session_id",
        (F.col("seq").cast("bigint") * 2 + F.col("pos")).alias("position"),
        F.col("line.role").alias("role"),
        F.col("line.content").alias("content"),
        "message_id",
    )
