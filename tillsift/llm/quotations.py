"""Reconstruct conversations from email and forum threads by linking quotes to their source messages.

Only built-in Spark functions are used. No step collects all rows of a thread or passage into one
task: source messages are found by aggregation, and reply chains are resolved by pointer doubling.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsift.operators.joins import lookup_join
from tillsift.operators.staging import Sized, checkpoint_eagerly, stage

MIN_PASSAGE_CHARS = 16
MAX_TURNS = 64

# Matches an attribution line such as "On Monday, Kim wrote:" in English, German, French or Spanish,
# when followed by a more deeply nested quote.
_ATTRIBUTION_PATTERN = (
    r"(?md)^(?=.*+(?<=:|: ))([ \t>]*+).{0,200}"
    r"(?:wrote|writes|schrieb.{0,100}|a écrit|escribió) ?: ?\n"
    r"(?=(?:[ \t>]*+\n)?\1 ?>)"
)
_SENTENCE_END_PATTERN = r"[.!?。](?=\s)|\n(?=[ \t]*+\n)"
_MESSAGE_KEYS = ["thread", "message"]


def link_replies(
    messages: DataFrame,
    thread_column: str = "conv_id",
    position_column: str = "turn",
    author_column: str = "role",
    text_column: str = "text",
) -> DataFrame:
    """Strip quoted text from each message and link the message to its parent in the thread.

    Outside fenced code, lines starting with `>` are quotes, and each marker adds a nesting level.
    A quoted passage is attributed to the first message in the thread that contains it unquoted,
    provided that message is earlier. Each level links to the message it quotes the most text from,
    with ties going to the later one, and the shallowest linked level gives the parent. The first
    reply to a message continues its conversation; other replies and parentless messages start new ones.

    Output columns are `thread`, `message`, `author`, `text`, `quotes` (level, source), `parent`,
    `opening` and `step` (zero-based within the conversation). Messages are keyed by (position, digest),
    where the digest breaks ties and null positions sort first. Duplicate rows are dropped, null text
    is treated as empty, and null is a valid thread key. Other input columns are ignored.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    digest = F.xxhash64(F.isnull(author_column), author_column, text).alias("digest")
    parsed = messages.select(
        F.col(thread_column).alias("thread"),
        F.struct(F.col(position_column).alias("position"), digest).alias("message"),
        F.col(author_column).alias("author"),
        _lines(text).alias("lines"),
    )
    unquoted_text = F.btrim(
        F.regexp_replace(_text_at_quote_level(F.lit(0)), r"\n{3,}", "\n\n"),
        F.lit(" \t\n"),
    )
    parsed = parsed.select(
        *_MESSAGE_KEYS,
        "author",
        unquoted_text.alias("text"),
        _extract_passages().alias("passages"),
    )
    parsed = checkpoint_eagerly(parsed.dropDuplicates(_MESSAGE_KEYS))

    links = _find_quote_links(parsed.select(*_MESSAGE_KEYS, F.inline("passages")))
    linked = lookup_join(parsed.drop("passages"), links, _MESSAGE_KEYS, "left")
    return lookup_join(
        linked, _resolve_reply_chains(links.frame), _MESSAGE_KEYS, "left"
    ).withColumns(
        {
            "quotes": F.coalesce("quotes", F.array()),
            "opening": F.coalesce("opening", "message"),
            "step": F.coalesce("step", F.lit(0)),
        }
    )


def build_conversations(replies: DataFrame, most_turns: int = MAX_TURNS) -> DataFrame:
    """Group the output of `link_replies` into conversations, with each message in exactly one.

    Each row has `thread`, the positions of the first message (`opening`) and its parent (`replies_to`),
    `turns` (position, author, text) in reply order, and a ChatML `transcript`. Conversations longer
    than `most_turns` are split across rows, numbered by a zero-based `part`.
    """
    turn = F.struct(F.col("message.position"), "author", "text").alias("turn")
    parts = replies.groupBy(
        "thread", "opening", F.floor(F.col("step") / most_turns).alias("part")
    )
    conversations = parts.agg(
        F.min_by("parent.position", "step").alias("replies_to"),
        F.sort_array(F.collect_list(F.struct("step", turn)))["turn"].alias("turns"),
    )
    return conversations.withColumns(
        {
            "opening": F.col("opening.position"),
            "transcript": F.array_join(F.transform("turns", _format_chat_turn), ""),
        }
    )


def _format_chat_turn(turn: Column) -> Column:
    """Format a turn as ChatML, escaping special tokens so a message cannot inject extra turns."""
    content = F.concat_ws(
        "\n", F.coalesce(turn["author"], F.lit("unknown")), turn["text"]
    )
    escaped = F.replace(content, F.lit("<|"), F.lit("< |"))
    return F.concat(F.lit("<|im_start|>"), escaped, F.lit("<|im_end|>\n"))


def _lines(text: Column) -> Column:
    """Parse text into (level, content) lines, removing quote markers and attribution lines."""

    def parse_line(line: Column, is_code: Column) -> Column:
        markers = F.when(is_code, "").otherwise(F.regexp_extract(line, r"^[ \t>]*>", 0))
        level = F.length(F.translate(markers, " \t", ""))
        return F.struct(
            level.alias("level"), F.substr(line, F.length(markers) + 1).alias("content")
        )

    def parse_segment(segment: Column, index: Column) -> Column:
        return F.transform(
            F.split(segment, "\n"), lambda line: parse_line(line, index % 2 == 1)
        )

    cleaned = F.regexp_replace(
        F.regexp_replace(text, r"\r\n?", "\n"), _ATTRIBUTION_PATTERN, ""
    )
    return F.flatten(
        F.transform(
            F.split(F.concat(F.lit("\n"), cleaned), r"\n(?=```)"), parse_segment
        )
    )


def _text_at_quote_level(level: Column) -> Column:
    """Concatenate the entries of the `lines` column at the given quote level."""
    return F.array_join(
        F.filter("lines", lambda line: line["level"] == level)["content"], "\n"
    )


def _extract_passages() -> Column:
    """Extract (level, passage, weight) for the full text, sentences and lines of each quote level.

    Sentences still match when a quote is rewrapped, and lines when it is truncated mid-sentence.
    Passages are hashed ignoring case, punctuation and whitespace, and weighted by length.
    """

    def normalize(text: Column) -> Column:
        """Keep only lowercased letters, digits and line feeds; mark sentence ends with carriage returns."""
        marked = F.regexp_replace(F.lower(text), _SENTENCE_END_PATTERN, "\r")
        return F.regexp_replace(
            F.replace(marked, F.lit(" ")), r"[^\p{L}\p{M}\p{N}\r\n]++", ""
        )

    def extract_block_passages(block: Column) -> Column:
        level, text = block["level"], block["text"]
        sentences = F.split(F.replace(text, F.lit("\n")), "\r")
        passages = F.concat(sentences, F.split(F.replace(text, F.lit("\r")), "\n"))
        long_passages = F.filter(
            passages, lambda passage: F.length(passage) >= MIN_PASSAGE_CHARS
        )
        return F.transform(
            F.array_remove(
                F.array_union(long_passages, F.array(F.array_join(sentences, ""))), ""
            ),
            lambda passage: F.struct(
                level.alias("level"),
                F.xxhash64(passage).alias("passage"),
                F.length(passage).alias("weight"),
            ),
        )

    blocks = F.transform(
        F.array_distinct("lines.level"),
        lambda level: F.struct(
            level.alias("level"), normalize(_text_at_quote_level(level)).alias("text")
        ),
    )
    return F.flatten(F.transform(blocks, extract_block_passages))


def _find_quote_links(passages: DataFrame) -> Sized:
    """Return `quotes` and `parent` for each message that quotes an earlier one."""
    unquoted = passages.where("level = 0").groupBy("thread", "passage")
    sources = stage(unquoted.agg(F.min("message").alias("source")))
    matched = lookup_join(passages.where("level > 0"), sources, ["thread", "passage"])
    candidates = matched.where("source < message").repartition(*_MESSAGE_KEYS)
    scores = candidates.groupBy(*_MESSAGE_KEYS, "level", "source").agg(
        F.sum("weight").alias("weight")
    )
    best_source = F.max(F.struct("weight", "source"))["source"].alias("source")
    quotes = F.sort_array(F.collect_list(F.struct("level", "source"))).alias("quotes")
    links = (
        scores.groupBy(*_MESSAGE_KEYS, "level")
        .agg(best_source)
        .groupBy(*_MESSAGE_KEYS)
        .agg(quotes)
    )
    return stage(links.withColumn("parent", F.col("quotes")[0]["source"]))


def _resolve_reply_chains(links: DataFrame) -> Sized:
    """Compute the chain root (`opening`) and depth (`step`) of each first reply by pointer doubling."""
    replies_by_parent = links.groupBy("thread", F.col("parent").alias("opening"))
    pointers = replies_by_parent.agg(F.min("message").alias("message")).selectExpr(
        *_MESSAGE_KEYS, "opening", "1L AS step", "false AS has_arrived"
    )
    while (chains := stage(pointers, n_open=F.count_if(~F.col("has_arrived")))).figures[
        "n_open"
    ]:
        next_hops = chains.frame.selectExpr(
            "thread",
            "message AS opening",
            "struct(opening, step, has_arrived) AS onward",
        )
        unresolved = chains.frame.where("NOT has_arrived")
        advanced = lookup_join(
            unresolved, chains.bounding(next_hops), ["thread", "opening"], "left"
        ).selectExpr(
            *_MESSAGE_KEYS,
            "coalesce(onward.opening, opening) AS opening",
            "step + coalesce(onward.step, 0) AS step",
            "coalesce(onward.has_arrived, true) AS has_arrived",
        )
        pointers = advanced.union(chains.frame.where("has_arrived"))
    return chains.bounding(chains.frame.drop("has_arrived"))
