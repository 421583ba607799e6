from settleflow.plans.settlement import order_verdicts
from settleflow.sources.tables import Tables
from tests import model
from tests.conftest import assert_same_rows, read_pandas, spark_rows

VERDICT_COLUMNS = ["id", "customer_id", "product_id", "product_count", "price", "status", "source", "ts"]


def test_order_verdicts_match_model(spark, folder):
    t = Tables(spark, folder)
    actual = spark_rows(order_verdicts(t.order_log, t.customer_accounts, t.product_stock))
    log = model.rows(read_pandas(folder, "order_log"))
    customers = model.rows(read_pandas(folder, "customer_accounts"))
    products = model.rows(read_pandas(folder, "product_stock"))
    expected = model.order_verdicts(log, customers, products)
    assert len(actual) == len(expected)
    assert_same_rows(actual, expected, ["payment_seq", "stock_seq"], VERDICT_COLUMNS)
