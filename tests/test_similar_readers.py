"""Similar-reader search indexes only the requested models and shuffles full vectors once."""

import numpy as np
from paperloom.plans import derived
from paperloom.settings import DEFAULT_AS_OF
from paperloom.sources.warehouse import Warehouse
from tests.helpers import Tables


def test_profile_index_adds_models_on_demand(spark, tmp_path, out):
    vectors = np.random.default_rng(0).normal(size=(3, 768)).tolist()
    tables = Tables.create(
        tmp_path / "data",
        interactions=[
            {"user_id": f"u{n}", "article_id": f"a{n}", "action_type": "read"}
            for n in range(3)
        ],
        article_vectors=[
            {"article_id": f"a{n}", "embedding_model": model, "embedding": vector}
            for n, vector in enumerate(vectors)
            for model in ("biobert", "scibert")
        ],
    )

    def index_and_count(model: str) -> dict[str, int]:
        index = derived.profile_index(
            Warehouse(spark, tables.path, out), DEFAULT_AS_OF, model
        )
        return dict(index.members.groupBy("model").count().collect())

    assert index_and_count("biobert") == {"biobert": 3}
    assert (
        index_and_count("scibert")
        == index_and_count("unknown")
        == {"biobert": 3, "scibert": 3}
    )
