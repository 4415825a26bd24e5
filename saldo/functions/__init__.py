"""Column expressions, all evaluated in the JVM.

``values`` and ``csv_text`` build SQL strings rather than Column objects. A load instantiates them
for every column of every table, and the Column API makes several Py4J calls per operator.
"""
