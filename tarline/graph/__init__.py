"""Block-partitioned graph algorithms for road networks.

Road networks have a large diameter: a path can span thousands of roads, so one Spark job per hop is
impractical. They also have strong spatial locality: few roads leave a region. The network is
therefore partitioned into spatial blocks of bounded size. Each task traverses its block locally,
and only data that crosses a block boundary is joined and shuffled again.
"""
