"""What the jobs expect of a language-model service, and a client for one."""

from collections.abc import Callable
from typing import NamedTuple

# HTTP status codes, in addition to 5xx, that affect a single request rather than the whole job.
RECOVERABLE_STATUS_CODES = (400, 408, 409, 413, 422, 429)


class Completion(NamedTuple):
    """The LLM response to a single prompt. ``reply`` is None if the request failed."""

    reply: str | None
    prompt_tokens: int | None = None
    completion_tokens: int | None = None


Client = Callable[[str], Completion]


def is_recoverable_error(error: BaseException) -> bool:
    """Return whether other requests may succeed, e.g. after a connection error or rate limit, but not a bad key or bug."""
    status = getattr(error, "status_code", None) or 0
    return (
        isinstance(error, (ConnectionError, TimeoutError))
        or status in RECOVERABLE_STATUS_CODES
        or status >= 500
    )


def connect_openai(llm_model: str) -> Client:
    """Create a client for the OpenAI chat API. Executors need the ``openai`` package and ``OPENAI_API_KEY``."""
    try:
        from openai import APIConnectionError, OpenAI
    except ImportError as error:
        raise ImportError(
            "Install the openai package, or pass your own connect function."
        ) from error
    completions = OpenAI(max_retries=0).chat.completions

    def request_completion(prompt: str) -> Completion:
        try:
            response = completions.create(
                model=llm_model,
                messages=[{"role": "user", "content": prompt}],
                response_format={"type": "json_object"},
                temperature=0.1,
            )
        except APIConnectionError as error:
            raise ConnectionError(str(error)) from error
        return Completion(
            response.choices[0].message.content,
            response.usage.prompt_tokens,
            response.usage.completion_tokens,
        )

    return request_completion
