import pytest
from tokenizers import Tokenizer

from replycast.llm.queries import BYTE_BPE_FILE, WORD_BPE_FILE, get_tokenizer_path


def _library_encoder(name: str):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="session")
def byte_bpe_ids():
    return _library_encoder(BYTE_BPE_FILE)


@pytest.fixture(scope="session")
def word_bpe_ids():
    return _library_encoder(WORD_BPE_FILE)
