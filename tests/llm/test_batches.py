from pitwall.llm.batches import _run_task, worker_cache


def test_worker_cache_is_reused_until_a_task_does_not_access_it():
    get_cached_value = worker_cache(lambda: object())

    def use_cache(batches):
        yield get_cached_value()

    first_result = list(_run_task(use_cache, iter([])))
    assert list(_run_task(use_cache, iter([]))) == first_result
    assert list(_run_task(iter, iter([]))) == []
    assert list(_run_task(use_cache, iter([]))) != first_result
