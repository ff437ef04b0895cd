"""Archives, page texts, chat perspectives and toxicity on small made-up inputs."""

import random

from fleetcube.llm import html_text, perspectives, toxicity, warc


def test_archives_round_trip(spark, scratch_dir):
    long = "<p>é\r\n\r\nWARC/1.1\r\n" + "x" * 200
    pages = spark.createDataFrame([(3, "http://a/1", long), (1, None, long), (2, "http://a/\r\n2", long), (4, "u", None), (5, "u", ""),
                                   (6, "u", "small"), (7, "u", "small")], "page_id long, url string, html string")
    warc.write_archives(pages, f"{scratch_dir}/archives")
    found = {r["page_id"]: r for r in warc.resolve_archives(spark, f"{scratch_dir}/archives").collect()}
    assert {i: (r["record_type"], r["refers_to"]) for i, r in found.items()} == {
        1: ("response", None), 2: ("revisit", 1), 3: ("revisit", 1), **{i: ("response", None) for i in (4, 5, 6, 7)}}
    assert {r["payload_bytes"] for i, r in found.items() if i < 4} == {len(long.encode())} and found[4]["payload_bytes"] == 0
    warc.write_archives(pages.limit(0), f"{scratch_dir}/none")
    assert warc.resolve_archives(spark, f"{scratch_dir}/none").count() == 0


def test_article_text_without_its_surroundings(spark):
    def page(i):
        return (f"<html><head><title>t{i}</title><script>if (a < b) x='</p>'</script></head><body><nav><a>menu {i}</a></nav>"
                f"<div class='cookie-notice'>We use cookies</div><div id=main><h1>Head &amp; {i}</h1><p>One <b>bold{i}</b><br>line<p>Two &lt; three"
                f"<form>mail</form></div><div class=\"comments\"><p>I liked {i}</p></div><aside>more {i}</aside><footer>&copy; {i}</footer>")
    pages = spark.createDataFrame([(i, f"http://host/{i}", page(i)) for i in range(6)] + [(6, None, None), (7, "x", ""), (8, "http://b/", "plain <text")],
                                  "page_id long, url string, html string")
    texts = {r["page_id"]: r["text"] for r in html_text.extract_main_text(pages).collect()}
    assert texts == {**{i: f"Head & {i}\nOne bold{i} line\nTwo < three" for i in range(6)}, 6: "", 7: "", 8: "plain <text"}
    assert html_text.extract_main_text(pages.limit(0)).count() == 0


def test_headline_and_lead_beside_the_body_stay(spark):
    def page(i):
        return (f"<html><body><div class=top>Our daily paper</div><article><h1>Head {i}</h1><p class=lead>Lead {i}</p>"
                f"<div class=body><p>{f'Word{i} ' * 60}</p></div><section>End {i}</section></article></body></html>")
    pages = spark.createDataFrame([(i, f"http://{'one' if i else 'single'}/{i}", page(i)) for i in range(5)], "page_id long, url string, html string")
    texts = {r["page_id"]: r["text"] for r in html_text.extract_main_text(pages).collect()}
    assert texts == {i: ("" if i else "Our daily paper\n") + f"Head {i}\nLead {i}\n{(f'Word{i} ' * 60).strip()}\nEnd {i}" for i in range(5)}


def test_layout_names_and_forms_keep_the_article():
    body = "A sentence of the article that runs on for a while. " * 4
    side = "<div class='main-sidebar'><p>Latest posts</p></div><div class='comments'><p>" + "I liked it. " * 40 + "</p></div>"
    for start, end in (("<article class='post has-sidebar'>", "</article>"), ("<div class='content sidebar'>", "</div>"),
                       ("<div class='post comments-open category-social'>", "</div>"), ("<article class='post sponsored'>", "</article>")):
        for page in (f"<body>{start}<p>{body}</p>{end}{side}</body>", f"<body><form id=all>{start}<p>{body}</p>{end}{side}</form></body>"):
            assert [text for _, text in html_text.read_blocks(page)[0]] == [body.strip()], page


def test_each_speaker_gets_a_perspective(spark):
    # Turns made up for this test.
    turns = spark.createDataFrame([(1, 0, "system", "Be kind"), (1, 1, "ann", "Hi"), (1, 2, "bob", "Hello"), (1, 2, "bob", "Hello"), (1, 3, None, None),
                                   (2, 0, "system", "alone"), (None, None, "ann", "lost")], "conv_id long, turn int, role string, text string")
    found = {(r["conv_id"], r["speaker"]): r for r in perspectives.rotate_perspectives(turns).collect()}
    assert set(found) == {(1, "ann"), (1, "bob"), (1, "unknown"), (None, "ann")}
    view = found[1, "bob"]
    assert view["text"] == ("<|im_start|>system\nBe kind<|im_end|>\n<|im_start|>user name=ann\nHi<|im_end|>\n"
                            "<|im_start|>assistant\nHello<|im_end|>\n<|im_start|>user name=unknown\n<|im_end|>\n")
    assert [view["text"][s["start"]:s["end"]] for s in view["learned"]] == ["Hello<|im_end|>\n"]
    parts = perspectives.rotate_perspectives(turns.where("conv_id = 1"), part_turns=2).where("speaker = 'ann'").orderBy("part").collect()
    assert "".join(p["text"] for p in parts) == found[1, "ann"]["text"]


def test_toxicity_on_held_out_texts(spark):
    random.seed(4)
    common = ["".join(random.choice(["th", "er", "on", "an", "in", "re"]) for _ in range(random.randint(1, 4))) for _ in range(400)]
    rude = ["blockhead", "nitwit", "dimwit"]  # made-up toxic vocabulary

    def text(toxic):
        out = random.choices(common, k=80)
        for _ in range(4 * toxic):
            out.insert(random.randrange(len(out)), random.choice(rude))
        return " ".join(out)
    data = [(text(i % 4 == 0), int(i % 4 == 0)) for i in range(800)]
    train = spark.createDataFrame(data[:500] + [(None, 1), ("x", None)], "text string, toxic int")
    model = toxicity.train(train)
    test = spark.createDataFrame([*data[500:], (None, 0), ("", 0)], "text string, toxic int")
    scored = toxicity.measure_distance(test, model).toPandas()
    right = ((model.score(scored["distance"].to_numpy()) >= toxicity.PREDICT_AT) == (scored["toxic"] == 1)).mean()
    assert right > 0.97
    assert toxicity.train(train.where("toxic = 0")).score(0.0) < toxicity.PREDICT_AT


def test_adverts_longer_than_a_short_article_are_left_out():
    advert = "<div class='ad'>" + "Buy this now, it is cheap and lasts. " * 5 + "</div>"
    texts = [text for _, text in html_text.read_blocks(f"<body>{advert}<article><h1>Title</h1><p>Short.</p></article></body>")[0]]
    assert texts == ["Title", "Short."]
    assert [text for _, text in html_text.read_blocks(f"<body>{advert}<div>Short.</div></body>")[0]] == ["Short."]
