"""Reference implementation of connected components using depth-first search."""

from collections import defaultdict


def find_connected_components(nodes, edges):
    neighbours, components = defaultdict(set), {}
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    for root in sorted(nodes):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in components:
                components[node] = root
                stack.extend(neighbours[node])
    return components
