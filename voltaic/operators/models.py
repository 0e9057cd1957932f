"""Model functions for ``generate``: the interface and an offline stand-in.

A model function takes a pandas Series of prompts (one Arrow batch), the
token budget and an optional system prompt, and returns a frame with
``text, prompt_tokens, completion_tokens, error`` aligned to the prompts.
Real deployments pass a function that calls their model endpoint; the
stand-in below needs no network and is deterministic, so dry runs and
tests exercise the plumbing (batching, per-row errors, token accounting)
without spending money.
"""

from __future__ import annotations

import pandas as pd


def word_count(text: str) -> int:
    return len(text.split())


def offline_judge(prompts: pd.Series, max_tokens: int, system: str | None = None) -> pd.DataFrame:
    """Deterministic stand-in judge: 'yes' when the prompt carries a non-empty answer."""
    texts = []
    for prompt in prompts:
        text = "" if prompt is None else str(prompt)
        answer = text.split("\nAnswer: ", 1)[1].rsplit("\nReply ", 1)[0] if "\nAnswer: " in text else ""
        texts.append("yes | an answer was given" if answer.strip() else "no | the answer is empty")
    n = len(texts)
    return pd.DataFrame({"text": texts,
                         "prompt_tokens": pd.Series([word_count(str(p)) for p in prompts], dtype="int64"),
                         "completion_tokens": pd.Series([word_count(t) for t in texts], dtype="int64"),
                         "error": [None] * n})


def offline_model(prompts: pd.Series, max_tokens: int, system: str | None = None,
                  provider: str | None = None, model: str | None = None) -> pd.DataFrame:
    """Deterministic stand-in: acknowledges the whole prompt, counts words as tokens.

    ``provider`` and ``model`` say whom to call; the stand-in answers alike for all.
    An empty or missing prompt yields a per-row error instead of text.
    """
    texts, p_tok, c_tok, errors = [], [], [], []
    for prompt in prompts:
        if prompt is None or (isinstance(prompt, float) and pd.isna(prompt)) or not str(prompt).strip():
            texts.append(None)
            p_tok.append(0)
            c_tok.append(0)
            errors.append("empty prompt")
            continue
        prompt = str(prompt)
        n = word_count(prompt) + (word_count(system) if system else 0)
        reply = f"Received {word_count(prompt)} words: {prompt}"
        texts.append(reply)
        p_tok.append(n)
        c_tok.append(min(max_tokens, word_count(reply)))
        errors.append(None)
    return pd.DataFrame({"text": texts, "prompt_tokens": pd.Series(p_tok, dtype="int64"),
                         "completion_tokens": pd.Series(c_tok, dtype="int64"),
                         "error": errors})
