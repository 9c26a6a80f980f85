"""Fault injection helpers that fail a job at a specific step."""

from pyspark.sql.streaming import DataStreamWriter


def fail_next_call(monkeypatch, target: object, name: str) -> None:
    """Patch a function or method so its next call raises without running the original."""

    def fail_once(*_):
        monkeypatch.undo()
        raise InterruptedError("made-up stop")

    monkeypatch.setattr(target, name, fail_once)


def crash_after_next_batch(monkeypatch) -> set[str]:
    """Fail each stream's next micro-batch after its writes complete but before the checkpoint commit.

    Return a set that is updated with the ID of each streaming query as it crashes.
    """
    original_foreach_batch = DataStreamWriter.foreachBatch
    crashed_query_ids = set()

    def patched_foreach_batch(writer, process_batch):
        def process_batch_and_fail(batch_df, batch_id):
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            process_batch(batch_df, batch_id)
            if query_id not in crashed_query_ids:
                crashed_query_ids.add(query_id)
                raise RuntimeError("made-up crash")

        return original_foreach_batch(writer, process_batch_and_fail)

    monkeypatch.setattr(DataStreamWriter, "foreachBatch", patched_foreach_batch)
    return crashed_query_ids
