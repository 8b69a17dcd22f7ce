"""Control strings that are split over neighbouring text parts stay text."""

from lineworks.llm.chat_format import CONTROL, format_chats, read_turns

PARTS = "conv_id long, turn long, role string, parts array<struct<type:string,text:string,ref:string,units:int>>"


def test_control_strings_split_at_every_place(spark):
    # Made up: parts that only form a control string together, next to real attachments.
    halves = [(c[:i], c[i:]) for c in CONTROL for i in range(1, len(c))]
    image = ("image", None, "cat.png", 2)
    rows = [(n, 0, "user", [("text", "a" + x, None, None), (None, y + "b", None, None), image, ("text", x, None, None), image]) for n, (x, y) in enumerate(halves)]
    chats = {r["conv_id"]: r for r in format_chats(spark.createDataFrame(rows, PARTS), parts_col="parts").collect()}
    for n, (x, y) in enumerate(halves):
        assert list(read_turns(chats[n]["formatted"])) == [("user", f"a{x}{y}b<|image|>{x}<|image|>")]
        assert chats[n]["formatted"].count("<|image|>") == len(chats[n]["attachments"]) == 2
