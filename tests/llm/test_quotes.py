"""The messages are made up for these tests."""

from kassabok.llm.quotes import conversations, quoted_lines, reply_links

MESSAGES = [
    (1, "user", "Where is the key?\n\nIt was here."),
    (2, "assistant", "> Where is the key?\n>\n> It was here.\nUnder the mat."),
    (3, "user", ">> where  is the KEY?\n> Under the mat.\nThanks!"),
    (4, "user", "> Under the mat.\r\nWhich mat?"),
    (5, "user", "A new topic\nThanks!"),
    (6, None, "> Thanks!\n> never written\nYou're welcome."),
    (7, "user", None),
    (8, "user", "> > > lost\n> nobody wrote this"),
    (9, "user", "> A new topic"),
]


def test_links_replies_and_drops_quotes(spark):
    rows = [(*m, "extra", 1) for m in MESSAGES]
    table = spark.createDataFrame(rows, "message_id long, role string, text string, author string, depth int").repartition(3)
    got = {r.message_id: r for r in conversations(table).collect()}
    assert {i: r.reply_to for i, r in got.items()} == {1: None, 2: 1, 3: 2, 4: 2, 5: None, 6: 3, 7: None, 8: None, 9: 5}
    assert {i: (r.conversation_id, r.depth) for i, r in got.items()} == {
        1: (1, 0), 2: (1, 1), 3: (1, 2), 4: (1, 2), 5: (5, 0), 6: (1, 3), 7: (7, 0), 8: (8, 0), 9: (5, 1),
    }
    assert got[1].text == "Where is the key?\nIt was here." and got[3].text == "Thanks!" and got[4].text == "Which mat?"
    assert got[7].text == got[8].text == got[9].text == ""


def test_long_chain_and_no_messages(spark):
    rows = [(i, "user", f"> line {i - 1}\nline {i}" if i else "line 0") for i in range(70)]
    table = spark.createDataFrame(rows, "message_id long, role string, text string")
    assert {(r.message_id, r.conversation_id, r.depth) for r in conversations(table).collect()} == {(i, 0, i) for i in range(70)}
    assert conversations(table.where("message_id < 0")).count() == 0


def test_replies_in_repeated_conversations_stay_in_their_copy(spark):
    talk = [
        "Is it open?\nI'm outside.", "> Is it open?\n> I'm outside.\nYes", "> > Is it open?\n> > I'm outside.\n> Yes\nThanks", "> I'm outside.\nWait there",
        "Is it far?", "> Is it far?\nYes", "> > Is it open?\n> > I'm outside.\n> Yes\nGood",
    ]
    parents = [None, 0, 1, 0, None, 4, 1]
    rows = [(copy * 10 + i, "user", text) for copy in range(30) for i, text in enumerate(talk)]
    lines = quoted_lines(spark.createDataFrame(rows, "message_id long, role string, text string").repartition(3))
    expected = {copy * 10 + i: copy * 10 + p for copy in range(30) for i, p in enumerate(parents) if p is not None}
    for block in (1 << 16, 16):
        assert {r.message_id: r.reply_to for r in reply_links(lines, block_messages=block).collect()} == expected
