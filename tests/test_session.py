from unittest.mock import MagicMock

import pytest

from tidepool.session import checkpoint_root


@pytest.mark.parametrize("master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"])
def test_a_cluster_needs_a_shared_folder(master):
    spark = MagicMock()
    spark.sparkContext.master, spark.conf.get.return_value = master, None
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_root(spark)
