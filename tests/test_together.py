import pytest
from conftest import assert_same_bag

from chronoframe.plans import shop


@pytest.mark.parametrize("wide", [1000, 6, 0])
def test_items_bought_together(spark, sf001, odd, wide):
    for base in (sf001, odd):
        assert assert_same_bag(shop.items_bought_together(spark, base, wide=wide), base, shop.ITEMS_BOUGHT_TOGETHER_SQL) > 0
