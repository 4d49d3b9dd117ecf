"""Fixed schemas of the shop's tables and of the jobs' result tables."""

from pyspark.sql.types import (DateType, DoubleType, IntegerType, LongType,
                               StringType, StructField, StructType, TimestampType)


def _schema(*fields) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


USER_VISIT_ACTION = _schema(
    ("date", StringType()),
    ("user_id", LongType()),
    ("session_id", StringType()),
    ("page_id", LongType()),
    ("action_time", StringType()),
    ("search_keyword", StringType()),
    ("click_category_id", LongType()),
    ("click_product_id", LongType()),
    ("order_category_ids", StringType()),
    ("order_product_ids", StringType()),
    ("pay_category_ids", StringType()),
    ("pay_product_ids", StringType()),
    ("city_id", LongType()),
)
ACTION_COLUMNS = USER_VISIT_ACTION.fieldNames()

USER_INFO = _schema(
    ("user_id", LongType()),
    ("username", StringType()),
    ("name", StringType()),
    ("age", IntegerType()),
    ("professional", StringType()),
    ("gender", StringType()),
)

PRODUCT_INFO = _schema(
    ("product_id", LongType()),
    ("product_name", StringType()),
    ("extend_info", StringType()),
)

CITY_INFO = _schema(
    ("city_id", LongType()),
    ("city_name", StringType()),
    ("area", StringType()),
)

AD_INFO = _schema(
    ("ad_id", LongType()),
    ("product_id", LongType()),
    ("category_id", LongType()),
)

# One record per message of the ad-click topic, as a message broker delivers it.
AD_CLICK_LOG = _schema(
    ("log_offset", LongType()),
    ("topic_partition", IntegerType()),
    ("arrival_ts", TimestampType()),
    ("value", StringType()),
)

BLACKLIST = _schema(("user_id", StringType()))

# A parsed ad click.
AD_CLICK = _schema(
    ("log_offset", LongType()),
    ("ts", TimestampType()),
    ("day", DateType()),
    ("area", StringType()),
    ("city", StringType()),
    ("user_id", LongType()),
    ("ad_id", LongType()),
)

CATEGORY_TOP10_RESULT = _schema(
    ("task_id", StringType()),
    ("category_id", StringType()),
    ("click_count", LongType()),
    ("order_count", LongType()),
    ("pay_count", LongType()),
)

CATEGORY_SESSION_RESULT = _schema(
    ("task_id", StringType()),
    ("category_id", StringType()),
    ("session_id", StringType()),
    ("click_count", LongType()),
)

PAGE_FLOW_RESULT = _schema(
    ("task_id", StringType()),
    ("page_flow", StringType()),
    ("conversion_rate", DoubleType()),
)

TABLE_SCHEMAS = {
    "user_visit_action": USER_VISIT_ACTION,
    "user_info": USER_INFO,
    "product_info": PRODUCT_INFO,
    "city_info": CITY_INFO,
    "ad_info": AD_INFO,
    "ad_click_log": AD_CLICK_LOG,
    "blacklist_seed": BLACKLIST,
}
