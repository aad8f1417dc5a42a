"""Helpers for inspecting Spark physical plans."""


def operators_with_column(column, df):
    """Return the names of the physical operators whose output schema contains the column."""
    nodes = [df._jdf.queryExecution().executedPlan().initialPlan()]
    names = []
    while nodes:
        node = nodes.pop()
        nodes += [node.children().apply(i) for i in range(node.children().size())]
        if column in node.schema().catalogString():
            names.append(node.nodeName())
    return names
