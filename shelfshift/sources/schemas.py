"""Explicit schemas for the warehouse tables. Jobs never infer a schema from files."""

from shelfshift.codes import CATEGORY_LEVELS

_CATEGORY_CODES_DDL = ", ".join(f"{level} string" for level in CATEGORY_LEVELS)

CATEGORY_FILE_SCHEMA = """
    item_first_cate_cd string, item_first_cate_name string, item_second_cate_cd string,
    item_second_cate_name string, item_third_cate_cd string, item_third_cate_name string"""

TABLE_SCHEMAS = {
    "page_views": f"""
        sku_id bigint, user_log_acct string, request_tm timestamp_ntz, session_id string, bs string,
        pop_vender_id string, {_CATEGORY_CODES_DDL}, dt date""",
    "order_lines": """
        sale_ord_id bigint, parent_sale_ord_id bigint, user_id string, item_sku_id bigint,
        sale_ord_tm timestamp_ntz, sale_ord_dt date, sale_qtty double, before_prefr_amount double,
        after_prefr_amount double, sale_ord_valid_flag int, pop_vender_id string,
        item_first_cate_cd string, item_third_cate_cd string, dt date""",
    "sku_snapshots": f"""
        item_sku_id bigint, sku_name string, sku_status_cd int, type_code int, wt double, spu_id bigint,
        {_CATEGORY_CODES_DDL}, list_price double, dt date""",
    "candidate_skus": """
        row_seq bigint, sku_id bigint, web_id int, sku_name string, item_third_cate_cd string,
        rival_price double, dt date""",
    "sku_attributes": """
        row_seq bigint, sku_id bigint, web_id int, attr_name string, attr_value string,
        item_third_cate_cd string, dt date""",
    "brand_names": """
        row_seq bigint, brand_id bigint, brand_name string, rival_brand_name string,
        item_third_cate_cd string, status int, dt date""",
    "profit_loss": """
        item_sku_id bigint, item_third_cate_name string, gmv double, net_profit double, cost_tax double,
        income double, grossfit double, gross_sales double, rebate_amunt_notax double, adv_amount double,
        store_fee double, deliver_fee double, dt date""",
    "sku_estimates": """
        item_sku_id bigint, average_net_sales double, total_net_sales double, first_day_of_sale date,
        predicted_sales double, switchprob_predicted double, old_user_halo_outside double,
        old_user_new_halo_within double, new_user_halo_outside double, new_user_halo_within double""",
    "shop_snapshots": """
        vender_id string, shop_name string, shop_url string, top_cid1 string, top_gmv double, dt date""",
    "shop_sku_matches": """
        sku_id1 bigint, main_sku_id1 bigint, shop_name1 string, pop_vender_id1 string,
        sku_id2 bigint, main_sku_id2 bigint, shop_name2 string, pop_vender_id2 string, dt date""",
    "shop_gmv": """
        vender_id string, sku_id bigint, main_sku_id bigint, cid3 string, brand_code string, gmv double,
        dt date""",
    "category_tree": f"line_no bigint, {CATEGORY_FILE_SCHEMA}",
}
