import pytest

from tillhouse.llm import recipes
from tillhouse.llm.support.tokenizer import Tokenizer


@pytest.fixture(scope="session")
def corpus(test_data) -> str:
    return str(test_data / "sf0.01")


@pytest.fixture(scope="session")
def byte_tokenizer(spark) -> Tokenizer:
    return recipes.tokenizer(spark, recipes.TRAINING_TOKENIZER)


@pytest.fixture(scope="session")
def piece_tokenizer(spark) -> Tokenizer:
    return recipes.tokenizer(spark, recipes.COUNTING_TOKENIZER)
