"""Column names and business codes shared across jobs."""

FIRST_CATEGORY = "item_first_cate_cd"
SECOND_CATEGORY = "item_second_cate_cd"
CATEGORY = "item_third_cate_cd"
CATEGORY_LEVELS = (FIRST_CATEGORY, SECOND_CATEGORY, CATEGORY)
MERGED_CATEGORY = "merged_cate_cd"
SKU = "item_sku_id"

# Placeholder user ID shared by all guest checkouts.
GUEST_USER_ID = "-1"

# sku_status_cd of a SKU that is on sale.
ON_SALE_STATUS = 3001

# Channel codes (bs) whose page views count as shopping traffic.
SHOPPING_CHANNELS = ("1", "13", "8", "311210")

# web_id values for the retailer's first-party store, its marketplace and the competitor site.
SELF_SITE, MARKETPLACE_SITE, RIVAL_SITE = SITES = (0, 1, 2)

# Attribute names: brand, level-4 subclass, origin, packaging and net weight.
BRAND = "品牌"
SUBCLASS = "细类"
ORIGIN = "产地"
PACKING = "包装"
NET_WEIGHT = "净含量"

# Attribute values: "missing", "other", and an alternate spelling of "other".
MISSING = "缺失"
OTHER = "其它"
OTHER_VARIANT = "其他"

# Level-1 categories of fast-moving consumer goods, across which customer spend is aggregated.
FMCG_CATEGORIES = ("1316", "1319", "1320", "12259", "911")

# Level-1 categories whose top shops are compared by sales volume.
TOP_LIST_CATEGORIES = (
    "1318",
    "6728",
    "1672",
    "9570",
    "1320",
    "6196",
    "1316",
    "12259",
    "1319",
    "6233",
    "6994",
    "9192",
    "9847",
    "12473",
)
