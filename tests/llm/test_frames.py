"""Test the DataFrame helpers shared by the corpus operators."""

from riskloom.llm.frames import checkpoint_to_storage, stored_briefly
from riskloom.sources import files


def test_temporary_table_is_deleted_and_derived_checkpoint_persists(spark):
    with stored_briefly(spark.range(10)) as temp_df:
        temp_files = temp_df.inputFiles()
        checkpointed_df = checkpoint_to_storage(temp_df.filter("id > 6"))
    assert temp_files and not any(files.exists(spark, path) for path in temp_files)
    assert sorted(row.id for row in checkpointed_df.collect()) == [7, 8, 9]
