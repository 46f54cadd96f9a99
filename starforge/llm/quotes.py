"""Build chat transcripts from email and forum archives where replies quote their parent message.

Quoted and original passages are normalised and hashed the same way, then joined on the hash to find
each message's parent. Quotes are then stripped and the messages are threaded in reply order.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.llm.corpus import eager, text_or_empty
from starforge.operators.joins import lookup
from starforge.runtime.scratch import land, materialize

# Matches the end of an email attribution line ("... wrote:") in English, German, French or Spanish.
_ATTRIBUTION_PATTERN = (
    r"(?iu)\b(wrote|writes|schrieb[^:]{0,80}|a écrit|escribió) ?:\s*$"
)
# Split on sentence and paragraph boundaries, not line breaks, since quoting may rewrap lines.
_PASSAGE_END_PATTERN = r"[.!?]\s|\n[ \t]*\n"
# Sort identical texts in buckets of 2 ** 8 turns to spread a frequent text across many tasks.
_STRETCH_BITS = 8


@eager
def link_replies(messages: DataFrame, min_chars: int = 12) -> DataFrame:
    """Link each message to its parent and compute its position in a dialogue.

    `messages` has `conv_id` (the topic), `turn` (the order within the topic), `role` and `text`. A
    line starting with n `>` markers is a quote at level n. Texts are compared case-insensitively on
    their alphanumeric characters, or on their symbols if they have no alphanumerics.

    If a quote level, or one contiguous block of it, matches a message's entire unquoted text,
    however short, its source is the latest such message earlier in the topic. Partial quotes are
    matched by passage: a sentence, extended with the following ones until it has `min_chars`
    alphanumeric characters. A passage's source is the first message in the topic that contains it
    unquoted. A message's parent is the earlier source it quotes at the lowest level; ties go to the
    most quoted source, then to the latest.

    The first reply to a message continues its dialogue; any other message starts a new one. Returns
    `conv_id`, `turn`, `role`, `text` without quotes and attribution lines, `reply_to` (a turn, or
    null), that quote's `quote_level`, `dialogue` (the root message) and a zero-based `position`.

    Null text is treated as empty, a null `conv_id` is its own topic, and a null turn sorts first.
    Identical rows are deduplicated; distinct messages with the same turn are ordered by hash. Other
    columns are ignored, and empty input gives empty output. No stage collects a topic in one task.
    """
    parsed = materialize(_parse_messages(messages, min_chars))
    links = materialize(_parents(parsed))
    first_replies = links.groupBy("parent").agg(F.expr("min(message) AS message"))
    return (
        parsed.select("message", "role", "text")
        .dropDuplicates(["message"])
        .join(links, "message", "left")
        .join(_positions(first_replies), "message", "left")
        .selectExpr(
            "message.conv_id",
            "message.turn",
            "role",
            "text",
            "parent.turn AS reply_to",
            "level AS quote_level",
            "coalesce(head, message) AS dialogue",
            "coalesce(distance, 0) AS position",
        )
    )


def format_dialogues(linked: DataFrame, part_messages: int = 64) -> DataFrame:
    """Aggregate the output of `link_replies` into `messages` in reply order and a `transcript`.

    Each row holds at most `part_messages` messages; longer dialogues continue in the next `part`.
    The transcript renders a null role as `unknown` and omits quote-only messages.
    """
    sorted_messages = (
        "sort_array(collect_list(struct(position, turn, reply_to, role, text)))"
    )
    formatted_messages = r"""transform(filter(messages, message -> message.text != ''), message ->
        concat('<|', coalesce(message.role, 'unknown'), '|>\n', message.text, '<|end|>'))"""
    return (
        linked.groupBy("dialogue", F.expr(f"position DIV {part_messages} AS part"))
        .agg(F.expr(f"{sorted_messages} AS messages"))
        .selectExpr(
            "dialogue.conv_id",
            "dialogue.turn AS first_turn",
            "part",
            "bigint(size(messages)) AS n_messages",
            "messages",
            rf"array_join({formatted_messages}, '\n') AS transcript",
        )
    )


def _parse_messages(messages: DataFrame, min_chars: int) -> DataFrame:
    """Parse each `message` into its `role`, unquoted `text` and hashes for every quote level.

    `passages` holds the hashes used to match partial quotes, and `wholes` those for full quotes.
    """
    parsed_lines = r"""transform(split(replace(text, '\r\n', '\n'), '\n'), line -> named_struct(
        'level', regexp_count(regexp_extract(line, r'^[ \t>]*', 0), '>'),
        'body', regexp_replace(line, r'^[ \t>]*> ?', '')))"""
    without_attributions = f"""filter(lines, (line, at) -> NOT (
        coalesce(get(lines, at + IF(get(lines, at + 1).body = '', 2, 1)).level, 0) > line.level
        AND line.body RLIKE r'{_ATTRIBUTION_PATTERN}'))"""
    # Lines at other levels become `>`, a safe block delimiter because no line body starts with it.
    level_text = r"array_join(transform(lines, line -> IF(line.level = level, line.body, '>')), '\n')"
    sentences = rf"""array_remove(transform(split(block, r'{_PASSAGE_END_PATTERN}'), sentence ->
        lower(regexp_replace(replace(sentence, ' '), r'[^\p{{L}}\p{{N}}]+', ''))), '')"""
    blocks = rf"""transform(array_remove(split({level_text}, r'(?md)^>[>\n]*'), ''),
        block -> named_struct('raw', block, 'sentences', {sentences}))"""
    parts = f"""transform(
        transform(array_distinct(lines.level),
            level -> named_struct('level', level, 'blocks', {blocks})),
        part -> named_struct('level', part.level, 'blocks', part.blocks, 'joined', named_struct(
            'raw', array_join(part.blocks.raw, ''),
            'sentences', flatten(part.blocks.sentences))))"""
    passage_text = f"""IF(length(sentence) >= {min_chars}, sentence,
        aggregate(slice(part.joined.sentences, at + 1, {min_chars}), '',
            (run, next) -> IF(length(run) < {min_chars}, concat(run, next), run)))"""
    # Passages overlap, so each is weighted by the length of its first sentence only.
    passages = f"""flatten(transform(parts, part -> transform(
        filter(
            transform(part.joined.sentences,
                (sentence, at) -> named_struct('wording', {passage_text}, 'chars', length(sentence))),
            passage -> length(passage.wording) >= {min_chars}),
        passage -> named_struct(
            'level', part.level, 'hash', xxhash64(passage.wording), 'chars', passage.chars))))"""
    normalized_texts = r"""transform(array_append(IF(part.level > 0, part.blocks, array()), part.joined),
        block -> IF(size(block.sentences) > 0,
            array_join(block.sentences, ''), regexp_replace(block.raw, r'(?U)\s+', '')))"""
    full_hashes = f"""flatten(transform(parts, part -> transform(
        array_remove(array_distinct({normalized_texts}), ''),
        wording -> named_struct(
            'level', part.level, 'hash', xxhash64(wording), 'chars', length(wording)))))"""
    unquoted_text = (
        r"btrim(array_join(filter(lines, line -> line.level = 0).body, '\n'), '\n')"
    )
    return (
        messages.select("conv_id", "turn", "role", text_or_empty())
        .selectExpr(
            "struct(conv_id, turn, xxhash64(role, role IS NULL, text) AS tie) AS message",
            "role",
            f"{parsed_lines} AS lines",
        )
        .withColumn("lines", F.expr(without_attributions))
        .selectExpr("message", "role", f"{unquoted_text} AS text", f"{parts} AS parts")
        .selectExpr(
            "message",
            "role",
            "text",
            f"{passages} AS passages",
            f"{full_hashes} AS wholes",
        )
    )


def _parents(parsed: DataFrame) -> DataFrame:
    """Return the `parent` and quote `level` for each `message` that quotes an earlier one."""
    return (
        _match_partial_quotes(parsed)
        .unionByName(_match_full_quotes(parsed))
        .groupBy("message")
        .agg(F.expr("max(struct(-level AS nearness, chars, parent)) AS best"))
        .selectExpr("message", "best.parent", "-best.nearness AS level")
    )


def _match_partial_quotes(parsed: DataFrame) -> DataFrame:
    """Sum the passage `chars` that each `message` quotes from each `parent` at each `level`."""
    passages = parsed.selectExpr(
        "message", "posexplode(passages) AS (place, one)"
    ).selectExpr(
        "struct(message.conv_id, one.hash) AS passage",
        "message",
        "place",
        "one.level",
        "one.chars",
    )
    sources = (
        passages.filter("level = 0")
        .groupBy("passage")
        .agg(F.expr("min(message) AS parent"))
    )
    # Deduplicate with collect_set so that duplicate rows do not inflate the total.
    quoted_chars = "aggregate(collect_set(struct(place, chars)), 0L, (total, one) -> total + one.chars)"
    return (
        lookup(passages.filter("level > 0"), sources, "passage", "inner")
        .filter("parent < message")
        .groupBy("message", "level", "parent")
        .agg(F.expr(f"{quoted_chars} AS chars"))
    )


def _match_full_quotes(parsed: DataFrame) -> DataFrame:
    """Match each full quote to the latest earlier `parent`, keeping its `level` and `chars`."""
    full_hashes = parsed.selectExpr("message", "inline(wholes)").selectExpr(
        f"""struct(message.conv_id, hash, shiftright(message.turn, {_STRETCH_BITS}) AS number)
            AS stretch""",
        "message",
        "level",
        "chars",
        "IF(level = 0, message, NULL) AS holder",
    )
    preceding = Window.rowsBetween(Window.unboundedPreceding, -1)
    across_buckets = preceding.partitionBy("stretch.conv_id", "stretch.hash").orderBy(
        "stretch.number"
    )
    # Sort a message's quotes before its unquoted text so that it cannot become its own parent.
    within_bucket = preceding.partitionBy("stretch").orderBy("message", F.desc("level"))
    prior_bucket_sources = (
        full_hashes.groupBy("stretch")
        .agg(F.expr("max(holder) AS holder"))
        .select("stretch", F.max("holder").over(across_buckets).alias("far"))
        .filter("far IS NOT NULL")
    )
    quotes = full_hashes.withColumn("near", F.max("holder").over(within_bucket)).filter(
        "level > 0"
    )
    return (
        lookup(quotes, prior_bucket_sources, "stretch")
        .selectExpr("message", "level", "coalesce(near, far) AS parent", "chars")
        .filter("parent IS NOT NULL")
    )


def _positions(first_replies: DataFrame) -> DataFrame:
    """Find each first reply's dialogue root (`head`) and `distance` from it by pointer doubling."""
    pointers = first_replies.selectExpr("message", "parent AS head", "1L AS distance")
    while True:
        next_hops = pointers.toDF("head", "further", "more")
        step = land(lookup(pointers, next_hops, "head"), moved=F.count("further"))
        pointers = step.rows.selectExpr(
            "message",
            "coalesce(further, head) AS head",
            "distance + coalesce(more, 0) AS distance",
        )
        if not step.figures["moved"]:
            return pointers
