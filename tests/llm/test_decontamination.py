from tickcast.llm import decontamination as dc


def test_edit_distance_to_the_best_part():
    assert dc.edit_distance("kitten", "a sitting cat", 3) == 2
    assert dc.edit_distance("abc", "xxabcxx", 1) == 0
    assert dc.edit_distance("abcdef", "zzz", 2) == 3


def test_finds_items_with_few_edits(spark, odd_documents, no_documents):
    item = "What is the name of the river that runs through the old town, and where does it meet the sea?"
    edited = item.upper().replace("RIVER", "RIVRE").replace(",", " --")
    rows = [(0, f"Before it. {item} After."), (1, edited), (2, item[:60]), (3, None), (4, ""), (5, "words " * 50_000 + item)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(1, item), (2, item), (3, None), (4, ""), (None, "nobody asks for this long item")], "item_id long, text string")
    found = {r.doc_id: (r.item_ids, r.fewest_edits) for r in dc.contamination(documents, items).collect()}
    assert found == {0: ([1, 2], 0), 1: ([1, 2], 2), 2: ([], None), 3: ([], None), 4: ([], None), 5: ([1, 2], 0)}
    assert dc.keep_uncontaminated(odd_documents, items).count() == odd_documents.count()
    assert dc.contamination(documents, items.limit(0)).where("contaminated").count() == 0
    assert dc.contamination(no_documents, items).count() == 0


def test_short_items_and_items_without_id(spark):
    items = spark.createDataFrame([(1, "Red fox"), (None, "a sentence that stands in no other text")], "item_id long, text string")
    texts = ["the red, fox", "fox", "a bored fox", "red foxes and a red fox", "here is a sentence that stands in no other text", "red foxes"]
    found = dc.contamination(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), items).orderBy("doc_id").collect()
    assert [(r.item_ids, r.contaminated) for r in found] == [([1], True), ([], False), ([], False), ([1], True), ([], True), ([], False)]


def test_rows_that_share_an_id_give_one_row_for_any_number_of_items(spark, monkeypatch):
    items = spark.createDataFrame([(1, "red fox"), (2, "blue hen"), (3, "old cat")], "item_id long, text string")
    documents = spark.createDataFrame([(7, "a red fox"), (7, "a blue hen"), (8, "a dog"), (None, "an old cat"), (None, "")], "doc_id long, text string")
    for block in (20_000, 1):
        monkeypatch.setattr(dc, "ITEMS_PER_BLOCK", block)
        found = dc.contamination(documents, items).collect()
        assert len(found) == 3
        assert {r.doc_id: (r.item_ids, r.contaminated) for r in found} == {7: ([1, 2], True), 8: ([], False), None: ([3], True)}
