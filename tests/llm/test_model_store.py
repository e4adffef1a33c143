"""Tests that a saved and reloaded language model produces the same scores as the original."""

import pytest

from halfstar.llm import model_store
from halfstar.llm.language_model import SuffixTreeModel
from halfstar.llm.model_store import load_language_model, save_language_model
from halfstar.storage.folder import Folder
from tests.llm.support import make_documents, text, to_sorted_tuples
from tests.support.plans import settings
from tests.support.stops import stopped_before


@pytest.mark.parametrize("n_texts", [0, 40])
def test_model_round_trips_after_interrupted_save_with_different_partition_count(
    spark, tmp_path, monkeypatch, n_texts
):
    monkeypatch.setattr(model_store, "PART_BYTES", 100)
    model = SuffixTreeModel.fit(
        make_documents(spark, [text(50, i % 3) for i in range(n_texts)])
    )
    folder = Folder(spark, str(tmp_path / "model"))
    docs = make_documents(spark, [text(50, 1), text(50, 7), "", None])
    with stopped_before("model"):
        save_language_model(model, folder)
    assert not folder.exists()

    save_language_model(model, folder)
    expected = to_sorted_tuples(model.score(docs))
    with settings(
        new_session := spark.newSession(), {"spark.sql.shuffle.partitions": "3"}
    ):
        loaded_model = load_language_model(Folder(new_session, folder.path))
        assert (
            to_sorted_tuples(
                loaded_model.score(new_session.createDataFrame(docs.toArrow()))
            )
            == expected
        )
    with pytest.raises(FileExistsError):
        save_language_model(model, folder)
