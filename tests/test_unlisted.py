"""Elements and attributes beyond the dictionary, on made-up records."""

from aidlake.plans import unlisted as U

from .conftest import activities, file_row, make_tables, rows

FIRST = """<iati-identifier x:check="7">QZ-1</iati-identifier>
  <transaction ref="T0"/><transaction ref="T1" own-mark="m"><value currency="USD">5</value><x:Fee-Part>1</x:Fee-Part><x:Fee-Part> 2 </x:Fee-Part></transaction>
  <title><narrative xml:lang="en" tone="dry">Listed</narrative></title>
  <contact-info><mail-box>here</mail-box></contact-info>
  <plan><narrative xml:lang="fr">Un</narrative><step nr="1"/><step nr="2">two<empty/>more</step></plan>
  <flag xml:lang="en"/><note>one &amp; only</note>"""
SECOND = "<iati-identifier>QZ-2</iati-identifier><note>first</note><plan><step>alone</step></plan><note/>"


def test_values_tables_and_links(spark):
    current = activities(FIRST, SECOND).replace("<iati-activities", '<iati-activities xmlns:x="http://x.example"').replace(
        "<iati-activity>", '<iati-activity xmlns:y="http://y.example" y:seal="s">', 1)
    old = activities("<iati-identifier>QZ-3</iati-identifier><note>dropped</note>", version="1.03")
    organisation = ('<iati-organisations version="2.03"><other/><iati-organisation><organisation-identifier>O</organisation-identifier>'
                    "<total-budget><extra-sum>3</extra-sum></total-budget><unit><a/></unit><unit/></iati-organisation></iati-organisations>")
    folder = make_tables([file_row("p", "a", current), file_row("p", "b", old), file_row("p", "c", current[:-9])],
                         [file_row("o", "o", organisation)])
    got = rows(U.unlisted_elements(spark, folder))
    assert sorted(tuple(r.values()) for r in got) == sorted([
        ("activity", "1", "seal", "s"), ("activity", "1", "iatiidentifier_check", "7"),
        ("transaction", "1.transaction.1", "ownmark", "m"),
        ("transaction_x:feepart", "1.transaction.1.x:feepart.0", "_", "1"), ("transaction_x:feepart", "1.transaction.1.x:feepart.1", "_", "2"),
        ("activity", "1", "title_narrative_tone", "dry"), ("contactinfo", "1.contactinfo.0", "mailbox", "here"),
        ("activity", "1", "plan_narrative", "Un"), ("plan_step", "1.step.0", "nr", "1"),
        ("plan_step", "1.step.1", "nr", "2"), ("plan_step", "1.step.1", "_", "twomore"), ("plan_step", "1.step.1", "empty", ""),
        ("activity", "1", "flag", ""), ("note", "1.note.0", "_", "one & only"),
        ("note", "2.note.0", "_", "first"), ("note", "2.note.1", "_", ""), ("plan_step", "2.step.0", "_", "alone"),
        ("organisation_totalbudget", "1.totalbudget.0", "extrasum", "3"),
        ("organisation_unit", "1.unit.0", "a", ""), ("organisation_unit", "1.unit.1", "_", "")])
