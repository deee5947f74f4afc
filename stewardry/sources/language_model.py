"""Putting prompts to a hosted language model from the executors."""

import json
import os
import sys
import time
import urllib.request
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# Tasks get this module's code along with their closures, so executors need not have the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A function from a prompt to the model's answer. It raises if the call fails.
Model = Callable[[str], str]

# The environment variable, on the executors, that holds the endpoint's bearer token if it needs one.
API_KEY_ENV_VAR = "STEWARDRY_MODEL_KEY"

_RESPONSE_SCHEMA = (
    "task_name string, subject_qn string, response_text string, error_message string"
)


def create_chat_model(url: str, model_name: str, timeout_s: float = 120) -> Model:
    """The model behind an endpoint that speaks the common chat-completions protocol."""

    def complete(prompt: str) -> str:
        body = {
            "model": model_name,
            "temperature": 0,
            "messages": [{"role": "user", "content": prompt}],
        }
        request = urllib.request.Request(
            url, json.dumps(body).encode(), {"Content-Type": "application/json"}
        )
        if key := os.getenv(API_KEY_ENV_VAR):
            request.add_unredirected_header("Authorization", f"Bearer {key}")
        with urllib.request.urlopen(request, timeout=timeout_s) as response:
            return json.load(response)["choices"][0]["message"]["content"]

    return complete


def query_model(
    requests: DataFrame,
    model: Model,
    calls_per_task: int = 8,
    attempts: int = 3,
    pause_s: float = 1,
) -> DataFrame:
    """The answer to each row of ``task_name``, ``subject_qn`` and ``prompt``.

    A call that fails is repeated after a pause that doubles each time. If all attempts fail, the row
    gets an ``error_message`` instead of a ``response_text``, and the job goes on. Every evaluation of
    the result calls the model again, so store it before using it.
    """

    def answer(prompt: str) -> tuple[str | None, str | None]:
        for attempt in range(attempts):
            if attempt:
                time.sleep(pause_s * 2 ** (attempt - 1))
            try:
                return model(prompt), None
            except Exception as error:
                message = f"{type(error).__name__}: {error}"
        return None, message

    def answer_batches(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        with ThreadPoolExecutor(calls_per_task) as pool:
            for batch in batches:
                answers = pool.map(answer, batch.pop("prompt"))
                yield batch.join(
                    pd.DataFrame(answers, columns=["response_text", "error_message"])
                )

    cores = requests.sparkSession.sparkContext.defaultParallelism
    spread = requests.select("task_name", "subject_qn", "prompt").repartition(
        cores, "task_name", "subject_qn"
    )
    return spread.mapInPandas(answer_batches, _RESPONSE_SCHEMA)
