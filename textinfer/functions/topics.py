"""Class labels of a topic model and the SQL expressions derived from them."""

import re
from dataclasses import dataclass

from textinfer.functions.sql import identifier, literal, struct_array_literal
from textinfer.functions.vectors import label_scores, sigmoid_scores


def quantize_score(score: str) -> str:
    """Round to six decimals for tie detection, avoiding the decimal arithmetic of ``round``."""
    return f"(rint({score} * 1e6) / 1e6)"


@dataclass(frozen=True)
class ClassList:
    """Class names for a model's leading outputs. Duplicate names map to a single topic."""

    names: tuple[str, ...]

    def __post_init__(self) -> None:
        if len(self.topics) < 2 or len(set(self.columns.values())) < len(self.topics):
            raise ValueError(
                f"need two or more topics with distinct column names: {self.names}"
            )

    @property
    def topics(self) -> list[str]:
        """The distinct class names in order of first occurrence, which is also the tie-break order."""
        return list(dict.fromkeys(self.names))

    @property
    def columns(self) -> dict[str, str]:
        """A mapping from each topic to its score column name."""
        return {topic: re.sub(r"\W+", "_", topic.lower()) for topic in self.topics}

    @property
    def quoted_columns(self) -> list[str]:
        return [identifier(column) for column in self.columns.values()]

    def scores(self, logits: str) -> str:
        """Convert a model's output vector to a struct with one sigmoid score per topic."""
        class_scores = sigmoid_scores(f"slice({logits}, 1, {len(self.names)})")
        return label_scores(class_scores, [self.columns[name] for name in self.names])

    def topic_of(self, label_index: str) -> str:
        """Return the topic at a zero-based index in the class list."""
        return f"get({literal(self.names)}, int({label_index}))"

    def best_topic(self, values: str) -> str:
        """Return the topic with the highest value, given an array with one value per topic."""
        argmax = f"int(array_position({values}, array_max({values}))) - 1"
        return f"get({literal(self.topics)}, {argmax})"

    def top_topic(self, struct: str | None = None) -> str:
        """Return the highest-scoring topic from the score columns or a struct of scores."""
        prefix = f"{struct}." if struct else ""
        return self.best_topic(
            f"array({', '.join(prefix + c for c in self.quoted_columns)})"
        )

    def top_score(self) -> str:
        return f"greatest({', '.join(self.quoted_columns)})"

    def mean_scores(self) -> list[str]:
        """Return aggregate expressions that average each score column, preserving its name."""
        return [f"avg({column}) AS {column}" for column in self.quoted_columns]

    def score_rows(self) -> str:
        """Return a generator expression that unpivots the scores into ``topic, score`` rows."""
        topic_columns = zip(self.topics, self.quoted_columns)
        return f"inline({struct_array_literal({'topic': literal(t), 'score': c} for t, c in topic_columns)})"


# Classes of the tweet topic model, in output order. The duplicate "Environment" is intentional.
TWEET_CLASSES = ClassList(
    (
        "Technology",
        "Environment",
        "Politics",
        "Entertainment",
        "Environment",
        "Health & Wellness",
    )
)
