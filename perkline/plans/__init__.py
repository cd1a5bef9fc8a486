"""The benefits pipeline composed from the generic operators.

``staging`` cleans the raw loads, ``models`` builds enrichment, quarantine,
fact and dimensions, ``reports``/``audits``/``quality``/``analytics`` answer
questions over them, ``deliveries`` applies delivered files, and ``refresh``
runs the whole chain with its gates.
"""
