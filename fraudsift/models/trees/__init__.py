"""Distributed decision trees, grown until their leaves are pure.

The size of such a tree scales with its training data, so it is never held in a single process: a
forest is stored as a table of nodes. (MLlib builds its forests in one process's memory and does not
support random split thresholds.) Training follows Panda, Herbach, Basu and Bayardo (2009):

* ``cuts`` defines the split rule for all nodes, so a tree is the same wherever training switches
  from distributed to local splits;
* ``crown`` splits the large nodes at the top of a tree by aggregating over the whole training set;
* ``growing`` shuffles each remaining node's rows to one task, where ``subtree`` grows it locally;
* ``scoring`` broadcasts a forest that fits a fixed size budget, and ``blocks`` joins a larger one;
* ``inspection`` queries the node table.

The root is node 1, and node ``i`` has children ``2i`` (feature value at most the threshold) and
``2i + 1``, so tasks can assign node ids without coordination.
"""
