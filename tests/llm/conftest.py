import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from bankstrata.llm.bpe import Vocabulary, get_default_vocabulary_path


@pytest.fixture(scope="session")
def corpus(data_dir) -> str:
    """Return the path to the sample corpus folder."""
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def corpus_texts(corpus) -> dict[int, str]:
    table = pq.read_table(f"{corpus}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return Vocabulary()


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(get_default_vocabulary_path())
