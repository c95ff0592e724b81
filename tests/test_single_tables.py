"""Jobs for single tables read no other sources and give what the whole load gives."""

import os

import pytest

from martwright.plans import load_jobs, quality_jobs, refresh_jobs
from martwright.plans.refresh import refreshed_mart

CUSTOMERS, PRODUCTS, STORES, PROMOTIONS, ORDERS, LINES = (
    ["customers"], ["products"], ["stores"], ["promotions"], ["shop_orders"], ["order_items"])
JOBS = [
    (load_jobs.clean_customers, CUSTOMERS), (load_jobs.clean_products, PRODUCTS), (load_jobs.clean_stores, STORES),
    (load_jobs.clean_promotions, PROMOTIONS), (load_jobs.clean_orders, ORDERS), (load_jobs.clean_order_items, LINES),
    (load_jobs.promotion_candidates, ORDERS + LINES + PROMOTIONS), (load_jobs.promotion_resolution, ORDERS + LINES + PROMOTIONS),
    (load_jobs.dim_customer_initial, CUSTOMERS), (load_jobs.dim_product_initial, PRODUCTS), (load_jobs.dim_store_initial, STORES),
    (load_jobs.dim_promotion_initial, PROMOTIONS), (load_jobs.dim_channel, ORDERS), (load_jobs.dim_payment_method, ORDERS),
    (load_jobs.dim_order_status, ORDERS), (load_jobs.dim_date, ORDERS),
    (refresh_jobs.bronze_upsert, LINES + ["order_item_batch"]), (refresh_jobs.detect_changes, CUSTOMERS + ["customer_batch"]),
    (refresh_jobs.scd2_customer, CUSTOMERS + ["customer_batch"]), (refresh_jobs.scd2_product, PRODUCTS + ["product_batch"]),
    (refresh_jobs.scd2_store, STORES + ["store_batch"]), (refresh_jobs.scd1_promotion, PROMOTIONS + ["promotion_batch"]),
    (refresh_jobs.refresh_lookup_dims, ORDERS + ["order_batch"]), (refresh_jobs.extend_calendar, ORDERS + ["order_batch"]),
    (quality_jobs.dq_current_customer_duplicates, CUSTOMERS), (quality_jobs.dq_current_product_duplicates, PRODUCTS),
]


@pytest.mark.parametrize("job,tables", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_a_job_needs_only_its_own_tables(spark, odd_dir, tmp_path, job, tables):
    for name in tables:
        os.symlink(f"{odd_dir}/{name}.parquet", f"{tmp_path}/{name}.parquet")
    assert job(spark, str(tmp_path)).count() > 0


@pytest.mark.parametrize("job,name", [(refresh_jobs.scd2_customer, "dim_customer"), (refresh_jobs.scd1_promotion, "dim_promotion"),
                                      (refresh_jobs.extend_calendar, "dim_date"), (refresh_jobs.refresh_lookup_dims, "dim_channel")])
def test_refreshed_dimensions_equal_those_of_a_whole_refresh(spark, odd_dir, job, name):
    got = job(spark, odd_dir)
    want = refreshed_mart(spark, odd_dir)[1].star()[name].select(got.columns)
    assert got.count() == want.count() and got.exceptAll(want).count() == 0
