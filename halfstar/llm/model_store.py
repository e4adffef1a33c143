"""Save and load suffix-tree models, so a model trained on a trusted corpus can score other corpora in later sessions."""

import math

import numpy as np

from halfstar.llm.language_model import SuffixTreeModel, TreeSettings, UnigramModel
from halfstar.llm.sharded_counts import ShardedCounts
from halfstar.llm.suffix_tree import SuffixTree
from halfstar.operators.frames import create_small_df
from halfstar.storage.folder import Folder

MODEL_FILE = "model.json"
COUNTS = ("words", "moves")
PART_BYTES = 1 << 20


def save_language_model(model: SuffixTreeModel, folder: Folder) -> None:
    """Save the model atomically. Executors write the count tables. Raise ``FileExistsError`` if the folder exists."""
    if folder.exists():
        raise FileExistsError(folder.path)
    arrays = {
        name: value
        for name, value in vars(model.tree).items()
        if isinstance(value, np.ndarray)
    }
    parts = (
        (name, part_idx, part.tobytes())
        for name, array in arrays.items()
        for part_idx, part in enumerate(
            np.array_split(array, math.ceil(array.nbytes / PART_BYTES) or 1)
        )
    )
    metadata = {
        "settings": vars(model.settings),
        "unigrams": model.unigrams._asdict(),
        "n_shards": {name: getattr(model, name).n_shards for name in COUNTS},
        "depth": model.tree.depth,
        "types": {name: array.dtype.str for name, array in arrays.items()},
    }

    def write_model(staging_dir: Folder) -> None:
        for name in COUNTS:
            (staging_dir / name).write_table(getattr(model, name).table)
        (staging_dir / "tree").write_table(
            create_small_df(
                folder.spark, parts, "field STRING, part INT, content BINARY"
            )
        )
        (staging_dir / MODEL_FILE).write_json(metadata)

    folder.publish(write_model)


def load_language_model(folder: Folder) -> SuffixTreeModel:
    """Load a saved model.

    Only the tree structure, whose size is bounded by the settings, is collected to the driver. The counts stay sharded.
    """
    metadata = (folder / MODEL_FILE).read_json()
    parts = sorted((folder / "tree").read_table().collect())
    arrays = {
        name: np.frombuffer(
            bytearray().join(part.content for part in parts if part.field == name),
            dtype,
        )
        for name, dtype in metadata["types"].items()
    }
    return SuffixTreeModel(
        tree=SuffixTree(**arrays, depth=metadata["depth"]),
        unigrams=UnigramModel(**metadata["unigrams"]),
        settings=TreeSettings(**metadata["settings"]),
        **{
            name: ShardedCounts(
                (folder / name).read_table(), metadata["n_shards"][name]
            )
            for name in COUNTS
        },
    )
